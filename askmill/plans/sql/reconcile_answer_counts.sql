-- uses: timed_questions
SELECT coalesce(strftime(created, '%Y-%m'), 'undated') AS month, count(*) AS n_questions,
       count(*) FILTER (exported = answer_count) AS n_agreeing,
       sum(greatest(answer_count - exported, 0))::BIGINT AS answers_missing,
       sum(greatest(exported - answer_count, 0))::BIGINT AS answers_surplus
FROM (SELECT *, (SELECT count(DISTINCT answer_id) FROM answer_posts a WHERE a.question_id = q.question_id) AS exported
      FROM timed_questions q WHERE answer_count IS NOT NULL)
GROUP BY 1
