-- uses: snapshot_spans
SELECT question_id, creation_date, last_seen_at, min(first_fetch) AS first_missed_at, count(*) AS n_missed
FROM (SELECT question_id, max(creation_date) AS creation_date, max(fetched_at) AS last_seen_at
      FROM snapshot_rows WHERE question_id IS NOT NULL GROUP BY question_id)
JOIN snapshot_spans ON first_fetch > last_seen_at AND oldest < creation_date AND creation_date < newest
GROUP BY ALL
