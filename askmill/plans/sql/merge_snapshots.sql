-- uses: typed_records
SELECT row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC NULLS LAST) AS sort_pos, *
FROM (SELECT * EXCLUDE (file_path, file_rank, landed_at, record_no) FROM typed_records
      QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY file_rank, record_no) = 1)
