-- uses: ranked_copies
SELECT * EXCLUDE (merge_no, age_no, n_copies) FROM ranked_copies WHERE merge_no = 1
