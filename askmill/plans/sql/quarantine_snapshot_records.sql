-- uses: judged_cells
WITH verdicts AS (
    SELECT file_path, record_no,
           NOT bool_or(name = 'question_id' AND NOT is_missing) AS no_id,
           NOT bool_or(name = 'creation_date' AND NOT is_missing) AS no_date,
           bool_or(name IN ('question_id', 'creation_date', 'score', 'answer_count', 'view_count', 'favorite_count')
                   AND NOT is_missing AND number IS NULL) AS bad_integer,
           bool_or(name IN ('answer_count', 'view_count', 'favorite_count') AND number < 0) AS negative_count,
           bool_or(name = 'tags' AND NOT is_missing AND NOT regexp_full_match(
               cell, $$\s*\[\s*(('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*)?\s*\]\s*$$)) AS bad_tags
    FROM judged_cells WHERE NOT is_short GROUP BY ALL
)
SELECT file_path, record_no, rule
FROM verdicts UNPIVOT (broken FOR rule IN (no_id, no_date, bad_integer, negative_count, bad_tags)) WHERE broken
UNION ALL
SELECT file_path, record_no, CASE WHEN len(cells) < len(header) THEN 'too_short' ELSE 'too_long' END
FROM file_records WHERE len(cells) <> len(header)
