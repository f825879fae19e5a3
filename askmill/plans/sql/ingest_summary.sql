-- uses: take_row_budget
WITH kept AS (
    SELECT run_id, coalesce(max_rows, 20000) AS budget, page_size,
           count(page) AS n_pages, coalesce(sum(n_items), 0)::BIGINT AS n_rows
    FROM collect_runs LEFT JOIN take_row_budget USING (run_id) GROUP BY ALL
)
SELECT k.run_id, n_pages + (p.page IS NOT NULL)::INT AS pages_requested,
       floor(budget / page_size)::BIGINT AS pages_expected, n_rows AS rows_collected,
       CASE WHEN n_rows >= budget THEN 'budget' ELSE coalesce(page_class, 'missing_page') END AS stop_reason,
       CASE WHEN page_class = 'http_error' THEN status_code END AS failing_status
FROM kept k LEFT JOIN checked_pages p ON p.run_id = k.run_id AND p.page = n_pages + 1 AND n_rows < budget
