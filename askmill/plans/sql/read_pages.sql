-- uses: checked_pages
SELECT run_id, page, r.fetched_at, page_class, n_items, list_min(dates) AS oldest, list_max(dates) AS newest
FROM api_responses r
JOIN (SELECT *, CASE WHEN n_items > 0 THEN json_extract(document, '$.items[*].creation_date')::BIGINT[] END AS dates
      FROM checked_pages) USING (run_id, page)
