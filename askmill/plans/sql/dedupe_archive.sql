-- uses: ranked_copies
SELECT row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC NULLS LAST) AS sort_pos,
       * EXCLUDE (snapshot_id, row_pos, fetched_at, merge_no, age_no, n_copies), snapshot_id, row_pos, n_copies
FROM ranked_copies WHERE merge_no = 1
