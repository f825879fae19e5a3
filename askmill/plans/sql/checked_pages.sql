SELECT *,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN NOT json_exists(document, '$.items') THEN 'api_error'
            WHEN coalesce(json_array_length(document, '$.items'), 0) = 0 THEN 'exhausted'
            ELSE 'ok' END AS page_class,
       CASE WHEN page_class = 'ok' THEN json_array_length(document, '$.items')::BIGINT ELSE 0 END AS n_items
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM api_responses)
