-- uses: file_records
SELECT file_path, f.file_rank, coalesce(max(len(header)), 0)::INT AS n_columns, coalesce(max(record_no), 0) AS n_records,
       try_cast(regexp_extract(file_path, 'raw_([0-9]+)_[0-9]{8}_[0-9]{4}\.csv$', 1) AS BIGINT) AS claimed_rows,
       claimed_rows = n_records AS count_matches
FROM ranked_files f LEFT JOIN file_records USING (file_path) GROUP BY file_path, f.file_rank
