-- uses: timed_questions, tag_lists
SELECT coalesce(strftime(created, '%Y-%m'), 'undated') AS month, count(*) AS n_questions,
       first(question_id ORDER BY creation_date DESC, question_id DESC) AS newest_id,
       last(question_id ORDER BY creation_date DESC, question_id DESC) AS oldest_id,
       coalesce(sum(view_count), 0)::BIGINT AS total_views, coalesce(sum(len(tag_list)), 0)::BIGINT AS tag_uses
FROM timed_questions LEFT JOIN tag_lists USING (tags) GROUP BY 1
