WITH cells AS (
    SELECT column_name, cell,
           CASE WHEN column_name IN ('title', 'body', 'tags') THEN length(cell) ELSE try_cast(cell AS BIGINT) END AS measure
    FROM (SELECT COLUMNS(* EXCLUDE (last_activity_date, owner_id))::VARCHAR FROM questions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        question_id, title, body, tags, creation_date, score, answer_count, view_count, favorite_count))
)
SELECT column_name, count(*) - count(cell) AS n_nulls, count(DISTINCT cell) AS n_distinct,
       min(measure) AS min_value, max(measure) AS max_value, avg(measure) AS mean_value
FROM cells GROUP BY column_name
