-- uses: take_until_failure
SELECT p.* FROM take_until_failure p JOIN collect_runs USING (run_id) WHERE rows_before < coalesce(max_rows, 20000)
