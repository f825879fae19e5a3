-- uses: timed_questions
SELECT level, coalesce(period, 'undated') AS period, count(*) AS n_questions,
       count(*) FILTER (answer_count > 0) AS n_answered, count(DISTINCT owner_id) AS n_askers,
       coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM (SELECT *, unnest(['day', 'month', 'year', 'total']) AS level,
             unnest([strftime(created, '%Y-%m-%d'), strftime(created, '%Y-%m'), strftime(created, '%Y'), 'all']) AS period
      FROM timed_questions)
GROUP BY 1, 2
