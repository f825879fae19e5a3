-- uses: timed_questions, tag_lists
WITH labelled AS (
    SELECT date_trunc('month', created)::DATE AS month, tag_list[1] AS first_tag, (answer_count > 0)::INT AS outcome,
           created < DATE '2026-03-01' AS is_past
    FROM timed_questions LEFT JOIN tag_lists USING (tags) WHERE created IS NOT NULL AND answer_count IS NOT NULL
), scored AS (
    SELECT month, outcome, (sum(outcome * is_past::INT) OVER peers + 1) / (sum(is_past::INT) OVER peers + 2) AS p
    FROM labelled WINDOW peers AS (PARTITION BY first_tag) QUALIFY NOT is_past
)
SELECT month, count(*) AS n_questions, sum(outcome)::BIGINT AS n_answered,
       avg(-ln(CASE WHEN outcome = 1 THEN p ELSE 1 - p END)) AS log_loss, avg((outcome - p) ** 2) AS brier,
       (SELECT avg((sign(y.p - n.p) + 1) / 2) FROM scored y JOIN scored n USING (month)
        WHERE y.month = s.month AND y.outcome = 1 AND n.outcome = 0) AS auc
FROM scored s GROUP BY month
