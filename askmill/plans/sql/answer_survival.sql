-- uses: question_waits, dated_posts
WITH durations AS (
    SELECT date_trunc('month', created)::DATE AS cohort, wait,
           coalesce(wait, (SELECT max(creation_date) FROM dated_posts) - creation_date) // 3600 AS hours
    FROM question_waits
), steps AS (
    SELECT cohort, hours, (SELECT count(*) FROM durations r WHERE r.cohort = d.cohort AND r.hours >= d.hours) AS n_at_risk,
           count(*) AS n_answered
    FROM durations d WHERE wait IS NOT NULL GROUP BY cohort, hours
)
SELECT *, product(1 - n_answered / n_at_risk) OVER (PARTITION BY cohort ORDER BY hours) AS still_unanswered FROM steps
