-- uses: timed_questions, tag_lists
SELECT question_id, nullif(title, '') AS title, nullif(body, '') AS body,
       CASE WHEN len(l.tag_list) = 0 THEN '' ELSE array_to_string(l.tag_list, '|') END AS tag_list,
       len(l.tag_list)::INT AS tag_count, created AS created_at, score, answer_count, view_count, favorite_count
FROM timed_questions LEFT JOIN tag_lists l USING (tags)
