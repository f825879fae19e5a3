-- uses: dated_posts
SELECT (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour,
       count(*) FILTER (is_question) AS n_questions, count(*) FILTER (NOT is_question) AS n_answers,
       count(DISTINCT owner_id) AS n_users, count(created) / nullif((SELECT count(*) FROM dated_posts), 0) AS share
FROM range(168) week(cell) LEFT JOIN dated_posts ON cell = (isodow(created) - 1) * 24 + hour(created) GROUP BY cell
