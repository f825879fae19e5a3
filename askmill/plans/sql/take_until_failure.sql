-- uses: checked_pages
SELECT run_id, page, n_items, (sum(n_items) OVER run - n_items)::BIGINT AS rows_before
FROM checked_pages WHERE page_class = 'ok'
WINDOW run AS (PARTITION BY run_id ORDER BY page)
QUALIFY row_number() OVER run = page
