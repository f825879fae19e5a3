-- uses: judged_cells
WITH headers AS (
    SELECT name, row_number() OVER (ORDER BY min([file_rank, pos]))::INT AS column_pos, count(*) AS n_files
    FROM record_cells WHERE record_no = 0 GROUP BY name
)
SELECT name AS column_name, column_pos, n_files, count(cell) AS n_values,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(number IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')) THEN 'float'
            ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN (SELECT * FROM judged_cells WHERE NOT is_missing) USING (name) GROUP BY 1, 2, 3
