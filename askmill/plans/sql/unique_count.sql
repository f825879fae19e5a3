SELECT count(*) AS unique_questions FROM (SELECT question_id FROM questions UNION SELECT question_id FROM snapshot_rows)
