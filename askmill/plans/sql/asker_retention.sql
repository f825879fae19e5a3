-- uses: question_waits
WITH newcomers AS (
    SELECT owner_id, date_trunc('month', created)::DATE AS cohort, coalesce(wait <= 86400, false) AS welcomed
    FROM question_waits WHERE owner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY creation_date, question_id) = 1
)
SELECT cohort, welcomed, date_diff('month', cohort, created)::INT AS months_later, count(DISTINCT owner_id) AS n_askers,
       count(DISTINCT owner_id) / max(cohort_size) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY cohort, welcomed) AS cohort_size FROM newcomers)
JOIN question_waits USING (owner_id) GROUP BY 1, 2, 3
