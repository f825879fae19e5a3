-- uses: question_tags
WITH ranked AS (
    SELECT date_trunc('week', created)::DATE AS week_start, tag, count(*) AS n_questions,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, tag)::INT AS tag_rank
    FROM question_tags WHERE created IS NOT NULL GROUP BY 1, 2
)
SELECT r.week_start, r.tag_rank, r.tag, r.n_questions, p.tag_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.tag = r.tag AND p.week_start = r.week_start - 7 WHERE r.tag_rank <= 10
