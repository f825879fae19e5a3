SELECT question_id, place // 100 + 1 AS page, (place % 100 + 1)::INT AS page_pos, creation_date, title
FROM (SELECT *, row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC) - 1 AS place FROM questions)
