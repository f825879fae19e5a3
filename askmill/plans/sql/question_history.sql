WITH copies AS (
    SELECT *, json_array(title, tags, score, answer_count)::VARCHAR AS content,
           content IS DISTINCT FROM lag(content) OVER sightings AS starts
    FROM (SELECT DISTINCT * FROM snapshot_rows WHERE question_id IS NOT NULL)
    WINDOW sightings AS (PARTITION BY question_id ORDER BY fetched_at, snapshot_id, row_pos)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY question_id ORDER BY fetched_at, snapshot_id, row_pos)::INT AS version_no
    FROM copies
)
SELECT question_id, version_no, title, tags, score, answer_count, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY question_id ORDER BY version_no) AS valid_to, count(*) AS n_copies
FROM numbered GROUP BY question_id, version_no, title, tags, score, answer_count
