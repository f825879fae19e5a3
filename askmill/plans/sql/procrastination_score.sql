-- uses: dated_posts, question_tags
WITH judged AS (
    SELECT p.owner_id, p.at_work,
           NOT p.is_question AND p.at_work
           AND EXISTS (SELECT 1 FROM question_tags t
                       WHERE t.question_id = p.question_id AND t.owner_id IS DISTINCT FROM p.owner_id)
           AND NOT EXISTS (SELECT 1 FROM question_tags t JOIN question_tags own USING (tag)
                           WHERE t.question_id = p.question_id AND own.owner_id = p.owner_id
                             AND p.creation_date - own.creation_date BETWEEN 0 AND 30 * 86400) AS is_diversion
    FROM dated_posts p WHERE p.owner_id IS NOT NULL
)
SELECT owner_id, count(*) AS n_posts, count(*) FILTER (at_work) AS n_at_work, count(*) FILTER (is_diversion) AS n_diversions,
       (n_diversions + 10 * (SELECT avg(is_diversion::INT) FROM judged)) / (n_posts + 10) AS procrastination_score
FROM judged GROUP BY owner_id
