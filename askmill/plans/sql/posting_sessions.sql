-- uses: dated_posts
WITH marked AS (
    SELECT *, coalesce(creation_date - lag(creation_date) OVER timeline > 1800, true) AS starts
    FROM dated_posts WHERE owner_id IS NOT NULL WINDOW timeline AS (PARTITION BY owner_id ORDER BY creation_date)
)
SELECT owner_id, session_no, min(created) AS started_at, max(creation_date) - min(creation_date) AS duration_seconds,
       count(*) FILTER (is_question) AS n_questions, count(*) FILTER (NOT is_question) AS n_answers,
       arg_min(at_work, created) AS at_work
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY owner_id ORDER BY creation_date)::BIGINT AS session_no FROM marked)
GROUP BY owner_id, session_no
