-- uses: file_records
SELECT file_path, file_rank, landed_at, record_no, unnest(range(len(header))) AS pos,
       unnest(header) AS name, unnest(cells) AS cell,
       len(cells) < len(header) AS is_short
FROM file_records WHERE len(cells) <= len(header)
