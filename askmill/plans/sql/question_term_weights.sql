-- uses: question_tags
SELECT question_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
       tf * ln(((SELECT count(*) FROM questions) + 1) / (df + 1)) AS weight
FROM (SELECT question_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM questions
      UNION ALL SELECT question_id, 'tag:' || tag FROM question_tags)
GROUP BY question_id, term
