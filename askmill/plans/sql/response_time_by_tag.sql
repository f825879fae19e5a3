-- uses: question_tags, question_waits
SELECT tag, count(*) AS n_questions, count(wait) AS n_answered, avg(wait) AS mean_seconds,
       quantile_cont(wait::DOUBLE, 0.5) AS median_seconds, quantile_cont(wait::DOUBLE, 0.9) AS p90_seconds
FROM question_tags JOIN question_waits USING (question_id) GROUP BY tag
