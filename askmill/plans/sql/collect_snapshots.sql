-- uses: collected_items
SELECT run_id, row_pos,
       'raw_' || count(*) OVER (PARTITION BY run_id)
              || strftime(make_timestamp(epoch_us(finished_at)), '_%Y%m%d_%H%M.csv') AS file_name,
       (item ->> 'question_id')::BIGINT AS question_id,
       nullif(item ->> 'title', '') AS title,
       nullif(item ->> 'body', '') AS body,
       item ->> 'tags' AS tags,
       (item ->> 'creation_date')::BIGINT AS creation_date,
       (item ->> 'score')::BIGINT AS score,
       (item ->> 'answer_count')::BIGINT AS answer_count,
       (item ->> 'view_count')::BIGINT AS view_count,
       (item ->> 'favorite_count')::BIGINT AS favorite_count
FROM collected_items
