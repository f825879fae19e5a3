-- uses: timed_questions
SELECT question_id, created AS created_at FROM timed_questions
