SELECT *, make_timestamp(creation_date * 1000000) AS created,
       isodow(created) <= 5 AND hour(created) BETWEEN 9 AND 17 AS at_work
FROM (SELECT owner_id, creation_date, true AS is_question, question_id FROM questions
      UNION ALL
      SELECT owner_id, creation_date, false, question_id FROM (SELECT DISTINCT * FROM answer_posts))
WHERE creation_date IS NOT NULL
