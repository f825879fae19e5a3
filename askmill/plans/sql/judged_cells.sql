-- uses: record_cells
SELECT *,
       coalesce(cell, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                              '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS is_missing,
       CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.0)?') THEN try_cast(split_part(cell, '.', 1) AS BIGINT) END AS number
FROM record_cells WHERE record_no > 0
