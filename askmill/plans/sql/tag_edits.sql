-- uses: tag_lists
WITH steps AS (
    SELECT tag_list, lag(tag_list) OVER (PARTITION BY question_id ORDER BY fetched_at, snapshot_id, row_pos) AS earlier
    FROM snapshot_rows JOIN tag_lists USING (tags) WHERE question_id IS NOT NULL AND tag_list IS NOT NULL
    QUALIFY earlier IS NOT NULL
)
SELECT tag, count(*) FILTER (NOT list_contains(earlier, tag)) AS n_added,
       count(*) FILTER (NOT list_contains(tag_list, tag)) AS n_removed
FROM (SELECT *, unnest(list_distinct(tag_list || earlier)) AS tag FROM steps) GROUP BY tag HAVING n_added + n_removed > 0
