-- uses: take_row_budget
SELECT run_id, 'raw_' || sum(n_items) || strftime(make_timestamp(epoch_us(finished_at)), '_%Y%m%d_%H%M.csv') AS file_name
FROM take_row_budget JOIN collect_runs USING (run_id) GROUP BY run_id, finished_at
