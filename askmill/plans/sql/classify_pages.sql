-- uses: checked_pages
SELECT run_id, page, site, status_code, page_class, n_items FROM checked_pages
