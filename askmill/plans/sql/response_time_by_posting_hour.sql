-- uses: question_waits
SELECT isodow(created)::INT AS weekday, hour(created)::INT AS hour, count(*) AS n_questions, count(wait) AS n_answered,
       count(*) FILTER (wait <= 3600) / count(*) AS share_within_hour,
       count(*) FILTER (wait <= 86400) / count(*) AS share_within_day,
       quantile_cont(wait::DOUBLE, 0.5) AS median_seconds
FROM question_waits GROUP BY 1, 2
