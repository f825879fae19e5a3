SELECT * FROM questions ORDER BY creation_date DESC NULLS LAST, question_id DESC LIMIT 100
