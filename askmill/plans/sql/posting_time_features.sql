-- uses: question_tags, question_waits
WITH by_tags AS (
    SELECT question_id, count(*) AS n_tags, max(recent) AS tag_recent
    FROM (SELECT question_id, count(*) OVER last_week AS recent FROM question_tags WHERE creation_date IS NOT NULL
          WINDOW last_week AS (PARTITION BY tag ORDER BY creation_date RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING))
    GROUP BY question_id
), by_owner AS (
    SELECT q.question_id, count(e.question_id) AS owner_questions,
           count(*) FILTER (e.creation_date + e.wait < q.creation_date) AS owner_answered
    FROM questions q LEFT JOIN question_waits e ON e.owner_id = q.owner_id AND e.creation_date < q.creation_date
    WHERE q.owner_id IS NOT NULL GROUP BY q.question_id
)
SELECT question_id, coalesce(n_tags, 0)::INT AS n_tags, coalesce(length(title), 0)::INT AS title_chars,
       coalesce(contains(body, '<code>'), false) AS has_code, isodow(created)::INT AS weekday, hour(created)::INT AS hour,
       owner_questions, owner_answered, coalesce(tag_recent, 0) AS tag_recent, answer_count > 0 AS answered
FROM timed_questions LEFT JOIN by_tags USING (question_id) LEFT JOIN by_owner USING (question_id)
WHERE created IS NOT NULL
