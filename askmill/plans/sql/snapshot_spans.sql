SELECT snapshot_id, min(creation_date) AS oldest, max(creation_date) AS newest, min(fetched_at) AS first_fetch
FROM snapshot_rows GROUP BY snapshot_id HAVING oldest IS NOT NULL
