-- uses: question_tags
WITH pairs AS (
    SELECT question_id, [a.tag, b.tag] AS members
    FROM question_tags a JOIN question_tags b USING (question_id) WHERE a.tag < b.tag
)
SELECT array_to_string(members, '|') AS tag_set, len(members)::INT AS set_size, count(*) AS est_count
FROM (SELECT members FROM pairs
      UNION ALL SELECT members || [tag] FROM pairs JOIN question_tags USING (question_id) WHERE members[2] < tag)
GROUP BY members HAVING count(*) * 500 >= (SELECT count(*) FROM questions)
