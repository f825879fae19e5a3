-- uses: tag_lists
SELECT question_id, to_json(tag_list)::VARCHAR AS tags FROM questions LEFT JOIN tag_lists USING (tags)
