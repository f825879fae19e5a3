-- uses: page_items
WITH RECURSIVE nodes AS (
    SELECT run_id, page, pos, NULL::VARCHAR AS field_path, item AS node FROM page_items
    UNION ALL
    SELECT run_id, page, pos, concat_ws('.', field_path, name), json_extract(node, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT field_path,
       CASE WHEN regexp_full_match(node::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(node) = 'DOUBLE' THEN 'float'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(DISTINCT (run_id, page, pos)) AS n_records,
       n_records / (SELECT count(*) FROM page_items) AS share,
       count(DISTINCT run_id) AS n_runs
FROM nodes WHERE field_path IS NOT NULL GROUP BY 1, 2
