SELECT *, row_number() OVER (
           ORDER BY contains(file_path, '/'),
                    nullif(regexp_extract(file_path, '([0-9]{8}_[0-9]{4})\.csv$', 1), '') NULLS LAST,
                    file_path) AS file_rank
FROM snapshot_files WHERE regexp_full_match(file_path, '(data/)?[^/]*raw_[^/]*\.csv')
