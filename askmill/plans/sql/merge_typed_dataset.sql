-- uses: typed_records, infer_union_schema
WITH winners AS (
    SELECT *, row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC NULLS LAST) AS sort_pos
    FROM (SELECT * FROM typed_records
          QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY file_rank, record_no) = 1)
), columns AS (
    SELECT column_name,
           CASE WHEN column_name IN ('title', 'body', 'tags') THEN 'string'
                WHEN column_name IN ('question_id', 'creation_date', 'score', 'answer_count', 'view_count',
                                     'favorite_count') THEN 'integer'
                ELSE replace(inferred_type, 'empty', 'float') END AS stored_type
    FROM infer_union_schema
)
SELECT sort_pos, column_name, question_id, stored_type,
       CASE WHEN stored_type = 'boolean' THEN lower(cell) = 'true' END AS boolean_value,
       CASE WHEN stored_type = 'integer' THEN number END AS integer_value,
       CASE WHEN stored_type = 'float' THEN try_cast(cell AS DOUBLE) END AS float_value,
       CASE WHEN stored_type = 'string' THEN cell END AS string_value
FROM winners w CROSS JOIN columns
LEFT JOIN (SELECT * FROM judged_cells WHERE NOT is_missing) c
       ON c.file_path = w.file_path AND c.record_no = w.record_no AND c.name = column_name
