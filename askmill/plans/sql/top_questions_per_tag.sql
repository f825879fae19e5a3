-- uses: question_tags
SELECT tag, row_number() OVER best::INT AS place, question_id, title, score, view_count
FROM question_tags
WINDOW best AS (PARTITION BY tag ORDER BY score DESC NULLS LAST, view_count DESC NULLS LAST, question_id DESC)
QUALIFY place <= 5
