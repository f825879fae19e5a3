WITH requests AS (
    SELECT *, count(*) OVER (ORDER BY micros RANGE 59999999 PRECEDING) AS last_minute
    FROM (SELECT DISTINCT run_id, page, status_code, epoch_us(fetched_at) AS micros FROM api_responses)
)
SELECT make_timestamp(micros)::DATE AS day, count(*) AS n_requests, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed, count(*) / 30000 AS quota_share,
       max(last_minute) AS peak_per_minute, max(last_minute) > 300 OR count(*) > 30000 AS over_limit
FROM requests GROUP BY 1
