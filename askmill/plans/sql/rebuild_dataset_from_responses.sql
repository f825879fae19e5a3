-- uses: collect_snapshots
SELECT row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC NULLS LAST) AS sort_pos, *
FROM (SELECT * EXCLUDE (row_pos, file_name) FROM collect_snapshots
      QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY right(file_name, 17), file_name, run_id, row_pos) = 1)
