-- The different archive rows of known snapshots, numbered per question in merge order and from the latest fetch.
SELECT r.*,
       row_number() OVER (PARTITION BY question_id
                          ORDER BY root_rank, saved_at NULLS LAST, file_name, snapshot_id, row_pos) AS merge_no,
       row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC, snapshot_id DESC, row_pos DESC) AS age_no,
       count(*) OVER (PARTITION BY question_id) AS n_copies
FROM (SELECT DISTINCT * FROM snapshot_rows) r JOIN snapshot_manifest USING (snapshot_id)
