-- uses: judged_cells
SELECT file_path, file_rank, landed_at, record_no,
       max(number) FILTER (name = 'question_id') AS question_id,
       max(nullif(cell, '')) FILTER (name = 'title') AS title,
       max(nullif(cell, '')) FILTER (name = 'body') AS body,
       max(nullif(cell, '')) FILTER (name = 'tags') AS tags,
       max(number) FILTER (name = 'creation_date') AS creation_date,
       max(number) FILTER (name = 'score') AS score,
       max(number) FILTER (name = 'answer_count') AS answer_count,
       max(number) FILTER (name = 'view_count') AS view_count,
       max(number) FILTER (name = 'favorite_count') AS favorite_count
FROM judged_cells GROUP BY ALL
