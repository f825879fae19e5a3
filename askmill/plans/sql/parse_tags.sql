-- uses: tag_lists
SELECT question_id, unnest(range(len(tag_list)))::INT AS tag_pos, unnest(tag_list) AS tag
FROM questions JOIN tag_lists USING (tags)
