SELECT * REPLACE (nullif(title, '') AS title, nullif(body, '') AS body, nullif(tags, '') AS tags) FROM questions
