-- uses: page_items
WITH items AS (
    SELECT run_id, (item ->> 'question_id')::BIGINT AS id, (item ->> 'creation_date')::BIGINT AS created,
           lag(created IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY page, pos) AS created_before
    FROM page_items
)
SELECT run_id, count(*) AS n_items, count(*) - count(id) AS n_without_id, count(DISTINCT id) AS n_unique,
       count(id) - count(DISTINCT id) AS n_repeats, count(*) FILTER (created > created_before) AS n_order_breaks
FROM items GROUP BY run_id
