-- Upload pages within 3 per playlist and thread pages within 8 per video, with item and reply counts.
WITH cu AS (SELECT * FROM upload_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), ct AS (SELECT * FROM thread_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1),
ru AS (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page_no) AS rk FROM cu),
rt AS (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page_no) AS rk FROM ct)
SELECT 'upload' AS kind, request_key, page_no, CAST(coalesce(len(CAST(json_extract(body, '$.items') AS JSON[])), 0) AS INT) AS items, 0 AS replies
FROM ru WHERE rk <= 3
UNION ALL
SELECT 'thread', request_key, page_no, CAST(coalesce(len(CAST(json_extract(body, '$.items') AS JSON[])), 0) AS INT),
       CAST(coalesce(list_sum(list_transform(CAST(json_extract(body, '$.items') AS JSON[]), lambda x: coalesce(len(CAST(json_extract(x, '$.replies.comments') AS JSON[])), 0))), 0) AS INT)
FROM rt WHERE rk <= 8
