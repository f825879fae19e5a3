-- uses: question_tags
WITH daily AS (
    SELECT tag, created::DATE AS day, count(*) AS n FROM question_tags WHERE created IS NOT NULL GROUP BY ALL
), looked_back AS (
    SELECT d.tag, d.day, d.n, coalesce(e.n, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily WHERE n >= 5) d
    LEFT JOIN daily e ON e.tag = d.tag AND e.day = d.day - back
    WHERE d.day - 28 >= (SELECT min(created)::DATE FROM timed_questions)
)
SELECT tag, day, n AS n_questions, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_sd
FROM looked_back GROUP BY tag, day, n HAVING n > baseline_mean + 3 * baseline_sd + 1e-9
