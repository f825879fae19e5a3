-- uses: ranked_copies
SELECT question_id, k.snapshot_id AS kept_snapshot_id, l.snapshot_id AS latest_snapshot_id,
       concat_ws(',', CASE WHEN k.title IS DISTINCT FROM l.title THEN 'title' END,
                      CASE WHEN k.tags IS DISTINCT FROM l.tags THEN 'tags' END,
                      CASE WHEN k.score IS DISTINCT FROM l.score THEN 'score' END,
                      CASE WHEN k.answer_count IS DISTINCT FROM l.answer_count THEN 'answer_count' END,
                      CASE WHEN k.view_count IS DISTINCT FROM l.view_count THEN 'view_count' END) AS changed_columns,
       l.view_count - k.view_count AS views_missed
FROM ranked_copies k JOIN ranked_copies l USING (question_id)
WHERE k.merge_no = 1 AND l.age_no = 1 AND changed_columns <> ''
