SELECT * FROM questions
