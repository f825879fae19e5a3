WITH candidates AS (
    SELECT * EXCLUDE (snapshot_id, row_pos, fetched_at) FROM snapshot_rows WHERE question_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY question_id
        ORDER BY last_activity_date DESC NULLS LAST, fetched_at DESC, snapshot_id DESC, row_pos DESC) = 1
), changes AS (
    SELECT c.*, CASE WHEN q.question_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM candidates c LEFT JOIN questions q USING (question_id)
    WHERE q.question_id IS NULL OR c.last_activity_date > q.last_activity_date
       OR (c.last_activity_date IS NOT NULL AND q.last_activity_date IS NULL)
)
SELECT * FROM changes UNION ALL SELECT *, 'kept' FROM questions ANTI JOIN changes USING (question_id)
