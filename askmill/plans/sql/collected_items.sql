-- uses: page_items
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS row_pos,
           dense_rank() OVER (PARTITION BY run_id ORDER BY page) AS good_page_no
    FROM page_items WHERE site = 'main'
)
SELECT * FROM numbered JOIN collect_runs USING (run_id)
WHERE good_page_no = page AND row_pos - pos < coalesce(max_rows, 20000)
