WITH deliveries AS (
    SELECT 'snapshots' AS feed, epoch_us(saved_at) // 1000000 AS happened, landed_at FROM snapshot_manifest
    UNION ALL SELECT 'answers', creation_date, landed_at FROM (SELECT DISTINCT * FROM answer_posts)
)
SELECT feed, date_trunc('month', make_timestamp(happened * 1000000))::DATE AS month, count(*) AS n_deliveries,
       count(*) FILTER (delay > 86400) AS n_over_a_day, quantile_cont(delay::DOUBLE, 0.5) AS median_seconds,
       quantile_cont(delay::DOUBLE, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, epoch_us(landed_at) // 1000000 - happened AS delay FROM deliveries WHERE happened IS NOT NULL)
GROUP BY 1, 2
