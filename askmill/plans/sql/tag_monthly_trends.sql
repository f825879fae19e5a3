-- uses: tag_month_grid
SELECT tag, month, n_questions, share, n_questions - lag(n_questions) OVER months AS change,
       (n_questions - lag(n_questions) OVER months) / nullif(lag(n_questions) OVER months, 0) AS growth
FROM tag_month_grid WHERE month >= first_month WINDOW months AS (PARTITION BY tag ORDER BY month)
