SELECT answer_order, count(*) AS n_answers, avg(coalesce(is_accepted, false)::INT) AS accepted_share,
       avg(score) AS mean_score, avg(delay) AS mean_delay_seconds
FROM (SELECT a.*, a.creation_date - q.creation_date AS delay,
             row_number() OVER (PARTITION BY question_id ORDER BY a.creation_date, answer_id) AS answer_order
      FROM (SELECT DISTINCT * FROM answer_posts) a JOIN questions q USING (question_id) WHERE delay >= 0)
GROUP BY answer_order
