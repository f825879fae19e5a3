-- uses: ranked_files
SELECT contains(file_path, '/')::INT AS root_rank, split_part(file_path, '/', -1) AS snapshot, file_path, file_rank
FROM ranked_files
