WITH metrics AS (
    SELECT question_id, name, amount FROM questions
    UNPIVOT (amount FOR name IN (answer_count, favorite_count, score, view_count))
), ranked AS (
    SELECT a.name AS column_a, b.name AS column_b, a.amount AS x, b.amount AS y,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM metrics a JOIN metrics b ON a.question_id = b.question_id AND a.name < b.name
    WINDOW by_x AS (PARTITION BY a.name, b.name ORDER BY a.amount), by_y AS (PARTITION BY a.name, b.name ORDER BY b.amount)
)
SELECT column_a, column_b, count(*) AS n_questions,
       nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank), 'NaN') AS spearman
FROM ranked GROUP BY ALL
