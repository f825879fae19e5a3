WITH ids AS (
    SELECT 'questions' AS table_name, question_id FROM questions
    UNION ALL SELECT 'snapshot_rows', question_id FROM snapshot_rows
)
SELECT table_name, count(*) AS n_rows,
       (SELECT count(*) FROM information_schema.columns c WHERE c.table_name = ids.table_name)::INT AS n_columns,
       count(DISTINCT [question_id]) AS unique_questions, n_rows - unique_questions AS surplus_rows
FROM ids GROUP BY table_name
