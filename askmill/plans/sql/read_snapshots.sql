-- uses: typed_records
SELECT * EXCLUDE (file_rank, landed_at) FROM typed_records
