WITH matched AS (
    SELECT q.question_id, a.answer_id, a.is_accepted, coalesce(a.owner_id = q.owner_id, false) AS own,
           CASE WHEN a.creation_date >= q.creation_date THEN a.creation_date - q.creation_date END AS delay
    FROM questions q LEFT JOIN (SELECT DISTINCT * FROM answer_posts) a USING (question_id)
)
SELECT question_id, count(delay) AS n_answers, count(answer_id) - count(delay) AS n_invalid,
       first(answer_id ORDER BY delay, answer_id) FILTER (delay IS NOT NULL) AS first_answer_id,
       min(delay) AS wait_seconds,
       first(own ORDER BY delay, answer_id) FILTER (delay IS NOT NULL) AS self_answered,
       min(delay) FILTER (is_accepted) AS accepted_wait_seconds
FROM matched GROUP BY question_id
