-- uses: question_waits
WITH lives AS (
    SELECT created::DATE AS asked, (created + to_seconds(wait))::DATE AS answered FROM question_waits
), calendar AS (
    SELECT unnest(generate_series(min(asked), greatest(max(asked), max(answered)), INTERVAL 1 DAY))::DATE AS day FROM lives
)
SELECT day, count(*) FILTER (asked = day) AS n_asked, count(*) FILTER (answered = day) AS n_first_answered,
       count(*) FILTER (coalesce(answered > day, true)) AS backlog,
       count(*) FILTER (coalesce(answered > day, true) AND asked <= day - 7) AS backlog_over_week
FROM calendar JOIN lives ON asked <= day GROUP BY day
