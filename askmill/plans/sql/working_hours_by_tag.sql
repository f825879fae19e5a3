-- uses: question_tags
SELECT tag, count(*) AS n_questions,
       avg((isodow(created) <= 5 AND hour(created) BETWEEN 9 AND 17)::INT) AS work_share,
       avg((isodow(created) > 5)::INT) AS weekend_share, avg((hour(created) < 6)::INT) AS night_share,
       weekend_share / nullif((SELECT avg((isodow(created) > 5)::INT) FROM timed_questions), 0) AS weekend_lift
FROM question_tags WHERE created IS NOT NULL GROUP BY tag
