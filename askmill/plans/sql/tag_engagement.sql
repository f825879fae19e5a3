-- uses: question_tags
SELECT tag, count(*) AS n_questions, count(DISTINCT owner_id) AS n_askers, sum(view_count)::BIGINT AS total_views,
       sum(favorite_count)::BIGINT AS total_favorites, quantile_cont(view_count, 0.5)::DOUBLE AS median_views,
       avg(score) AS mean_score, avg((answer_count = 0)::INT) AS unanswered_share
FROM question_tags GROUP BY tag
