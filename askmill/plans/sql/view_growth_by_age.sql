WITH sightings AS (
    SELECT question_id, view_count, epoch_us(fetched_at) AS micros, micros - creation_date * 1000000 AS age
    FROM snapshot_rows WHERE question_id IS NOT NULL AND view_count IS NOT NULL AND age >= 0
    QUALIFY row_number() OVER (PARTITION BY question_id, fetched_at ORDER BY snapshot_id DESC, row_pos DESC) = 1
), steps AS (
    SELECT age, lead(view_count) OVER seen - view_count AS gain, lead(micros) OVER seen - micros AS duration
    FROM sightings WINDOW seen AS (PARTITION BY question_id ORDER BY micros) QUALIFY gain IS NOT NULL
)
SELECT age // 86400000000 AS age_days, count(*) AS n_steps, count(*) FILTER (gain < 0) AS n_falling,
       sum(gain)::BIGINT AS views_gained, sum(gain) / (sum(duration) / 86400000000) AS views_per_day
FROM steps GROUP BY 1
