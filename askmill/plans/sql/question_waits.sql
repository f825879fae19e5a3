-- uses: timed_questions
SELECT q.*,
       (SELECT min(a.creation_date) FROM answer_posts a
        WHERE a.question_id = q.question_id AND a.creation_date >= q.creation_date) - q.creation_date AS wait
FROM timed_questions q WHERE creation_date IS NOT NULL
