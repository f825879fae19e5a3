-- uses: snapshot_spans
WITH gaps AS (
    SELECT DISTINCT newest AS gap_start, (SELECT min(oldest) FROM snapshot_spans n WHERE n.oldest > s.newest) AS gap_end
    FROM snapshot_spans s
    WHERE NOT EXISTS (SELECT 1 FROM snapshot_spans o WHERE o.oldest <= s.newest AND o.newest > s.newest)
)
SELECT *, gap_end - gap_start AS gap_seconds,
       (SELECT count(*) FROM questions WHERE creation_date > gap_start AND creation_date < gap_end) AS n_known_questions
FROM gaps WHERE gap_end IS NOT NULL
