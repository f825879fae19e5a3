-- uses: ranked_files
-- Record 0 is the header.
WITH records AS (
    SELECT file_path, file_rank, landed_at, unnest(range(len(texts))) AS record_no, unnest(texts) AS record
    FROM (SELECT *, regexp_extract_all(file_text, '([^"\r\n]|"[^"]*")+') AS texts FROM ranked_files)
), split AS (
    SELECT * EXCLUDE (record),
           [CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE left(cell, -1) END
            FOR cell IN regexp_extract_all(record || ',', '([^",]|"[^"]*")*,')] AS cells
    FROM records
)
SELECT r.*, h.cells AS header FROM split r JOIN split h ON h.file_path = r.file_path AND h.record_no = 0
