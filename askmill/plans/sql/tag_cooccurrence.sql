-- uses: question_tags
WITH uses AS (SELECT question_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM question_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT question_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.question_id = b.question_id AND a.tag < b.tag GROUP BY a.tag, b.tag, a.n, b.n
