-- uses: checked_pages
SELECT run_id, site, page, unnest(range(1, n_items + 1)) AS pos, unnest(json_extract(document, '$.items[*]')) AS item
FROM checked_pages WHERE page_class = 'ok'
