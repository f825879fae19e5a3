-- uses: dated_posts
WITH marked AS (
    SELECT *, creation_date - lag(creation_date) OVER (PARTITION BY owner_id ORDER BY creation_date) AS pause,
           created::DATE - dense_rank() OVER (PARTITION BY owner_id ORDER BY created::DATE)::INT AS streak_id,
           count(*) OVER (PARTITION BY owner_id, hour(created)) AS hour_posts
    FROM dated_posts WHERE owner_id IS NOT NULL
)
SELECT owner_id, count(*) AS n_posts, count(DISTINCT created::DATE) AS active_days, max(streak) AS longest_streak,
       max(pause) AS longest_pause_seconds, first(hour(created) ORDER BY hour_posts DESC, hour(created))::INT AS peak_hour,
       avg(at_work::INT) AS work_share
FROM (SELECT *, count(DISTINCT created::DATE) OVER (PARTITION BY owner_id, streak_id) AS streak FROM marked)
GROUP BY owner_id
