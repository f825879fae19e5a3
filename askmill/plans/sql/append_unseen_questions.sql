-- uses: dedupe_by_key
SELECT *, NULL::BIGINT AS source_snapshot_id FROM questions
UNION ALL
SELECT * EXCLUDE (snapshot_id, row_pos, fetched_at), snapshot_id
FROM dedupe_by_key ANTI JOIN questions USING (question_id) WHERE question_id IS NOT NULL
