-- uses: ranked_copies
WITH copies AS (
    SELECT *, count(DISTINCT snapshot_id) OVER (PARTITION BY question_id) AS n_snapshots FROM ranked_copies
)
SELECT snapshot_id, count(row_pos) AS n_rows, count(DISTINCT [question_id]) FILTER (row_pos IS NOT NULL) AS n_ids,
       count(*) FILTER (merge_no = 1) AS n_won, count(DISTINCT [question_id]) FILTER (n_snapshots = 1) AS n_only_here,
       n_won = 0 AS redundant
FROM snapshot_manifest LEFT JOIN copies USING (snapshot_id) GROUP BY snapshot_id
