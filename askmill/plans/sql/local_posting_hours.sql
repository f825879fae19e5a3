-- uses: dated_posts
WITH placed AS (
    SELECT owner_id, zones.name AS time_zone, at_work, timezone(zones.name, to_timestamp(creation_date)) AS clock
    FROM dated_posts
    LEFT JOIN user_profiles ON user_id = owner_id
    LEFT JOIN pg_timezone_names() zones ON lower(zones.name) = lower(trim(time_zone))
    WHERE owner_id IS NOT NULL
)
SELECT owner_id, time_zone, count(*) AS n_posts, avg(at_work::INT) AS utc_work_share,
       avg((isodow(clock) <= 5 AND hour(clock) BETWEEN 9 AND 17)::INT) AS work_share,
       avg((hour(clock) < 6)::INT) AS night_share, avg((isodow(clock) >= 6)::INT) AS weekend_share
FROM placed GROUP BY ALL
