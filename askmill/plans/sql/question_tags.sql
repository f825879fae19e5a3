-- uses: timed_questions, tag_lists
SELECT q.*, unnest(list_distinct(tag_list)) AS tag FROM timed_questions q JOIN tag_lists USING (tags)
