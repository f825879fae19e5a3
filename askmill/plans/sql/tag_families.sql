-- uses: tag_cooccurrence
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM tag_cooccurrence WHERE n_both >= 2 AND 10 * n_both >= n_a + n_b - n_both
), reached AS (
    SELECT DISTINCT tag, tag AS kin FROM question_tags
    UNION SELECT r.tag, l.other FROM reached r JOIN links l ON l.tag = r.kin
)
SELECT tag, min(kin) AS family, count(*) AS family_size, (SELECT count(*) FROM links l WHERE l.tag = r.tag) AS n_links
FROM reached r GROUP BY tag
