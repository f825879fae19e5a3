-- uses: tag_month_grid
SELECT * REPLACE (CASE WHEN abs(slope) < 1e-15 THEN 0 ELSE nullif(slope, 'NaN') END AS slope)
FROM (SELECT tag, sum(n_questions)::BIGINT AS n_questions, avg(share) AS mean_share,
             regr_slope(share, date_diff('month', first_month, month)) AS slope,
             first(month ORDER BY share DESC, month) AS peak_month
      FROM tag_month_grid WHERE share IS NOT NULL GROUP BY tag)
