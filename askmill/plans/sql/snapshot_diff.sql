WITH pairs AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY saved_at, snapshot_id) AS previous_snapshot_id
    FROM snapshot_manifest WHERE saved_at IS NOT NULL QUALIFY previous_snapshot_id IS NOT NULL
), held AS (
    SELECT snapshot_id, question_id, json_array(title, tags, score, answer_count, view_count)::VARCHAR AS content
    FROM snapshot_rows WHERE question_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, question_id ORDER BY row_pos) = 1
), sides AS (
    SELECT snapshot_id, n.content AS now, o.content AS earlier
    FROM held n FULL JOIN (SELECT p.snapshot_id, question_id, content
                           FROM pairs p JOIN held h ON h.snapshot_id = p.previous_snapshot_id) o
         USING (snapshot_id, question_id)
)
SELECT snapshot_id, previous_snapshot_id,
       count(now) FILTER (earlier IS NULL) AS n_added, count(earlier) FILTER (now IS NULL) AS n_dropped,
       count(*) FILTER (now <> earlier) AS n_changed, count(*) FILTER (now = earlier) AS n_unchanged
FROM pairs LEFT JOIN sides USING (snapshot_id) GROUP BY ALL
