-- uses: question_tags
-- Every tag in every month from the first question to the last, with zeros.
WITH uses AS (
    SELECT tag, date_trunc('month', created)::DATE AS month, count(*) AS n FROM question_tags
    WHERE created IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', created)::DATE AS month, count(*) AS month_total FROM timed_questions GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM totals
)
SELECT tag, month, coalesce(n, 0) AS n_questions, coalesce(n, 0) / month_total AS share, first_month
FROM (SELECT tag, min(month) AS first_month, unnest((SELECT list(month) FROM months)) AS month FROM uses GROUP BY tag)
LEFT JOIN uses USING (tag, month) LEFT JOIN totals USING (month)
