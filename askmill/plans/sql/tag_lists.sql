-- Every different tag text with its list, which is null if the text is malformed.
SELECT tags,
       CASE WHEN regexp_full_match(tags, $$\s*\[\s*(('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*)?\s*\]\s*$$)
            THEN [quoted[2:-2] FOR quoted IN regexp_extract_all(tags, $$'[^']*'|"[^"]*"$$)] END AS tag_list
FROM (SELECT tags FROM questions UNION SELECT tags FROM snapshot_rows)
