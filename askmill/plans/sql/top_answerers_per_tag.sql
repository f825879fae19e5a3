-- uses: question_tags
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY n_accepted DESC, n_answers DESC, owner_id)::INT AS place,
       owner_id, n_accepted, n_answers
FROM (SELECT tag, a.owner_id, count(*) FILTER (is_accepted) AS n_accepted, count(*) AS n_answers
      FROM (SELECT DISTINCT * FROM answer_posts) a JOIN question_tags q USING (question_id)
      WHERE a.owner_id IS NOT NULL AND a.owner_id IS DISTINCT FROM q.owner_id GROUP BY 1, 2)
QUALIFY place <= 5
