-- uses: tag_lists
WITH steps AS (
    SELECT owner_id, list_distinct(tag_list) AS later,
           lag(list_distinct(tag_list)) OVER (PARTITION BY owner_id ORDER BY creation_date, question_id) AS earlier
    FROM questions JOIN tag_lists USING (tags)
    WHERE owner_id IS NOT NULL AND creation_date IS NOT NULL AND len(tag_list) > 0
), moves AS (
    SELECT from_tag, to_tag, count(*) AS n_moves, count(DISTINCT owner_id) AS n_askers
    FROM steps, unnest(earlier) f(from_tag), unnest(later) t(to_tag)
    WHERE NOT list_contains(later, from_tag) AND NOT list_contains(earlier, to_tag)
    GROUP BY ALL
)
SELECT m.*, m.n_moves / sum(m.n_moves) OVER (PARTITION BY m.from_tag) AS share,
       m.n_moves - coalesce(back.n_moves, 0) AS net_moves
FROM moves m LEFT JOIN moves back ON back.from_tag = m.to_tag AND back.to_tag = m.from_tag
