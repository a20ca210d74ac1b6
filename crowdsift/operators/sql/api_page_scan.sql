-- Every item of every counted page (latest good fetch per request_key and page_no).
WITH cc AS (SELECT * FROM channel_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), cu AS (SELECT * FROM upload_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), cv AS (SELECT * FROM video_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), ct AS (SELECT * FROM thread_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), ca AS (SELECT * FROM account_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1),
it AS (
  SELECT 'channel' AS kind, request_key, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS item_pos FROM cc
  UNION ALL
  SELECT 'upload' AS kind, request_key, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS item_pos FROM cu
  UNION ALL
  SELECT 'video' AS kind, request_key, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS item_pos FROM cv
  UNION ALL
  SELECT 'thread' AS kind, request_key, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS item_pos FROM ct
  UNION ALL
  SELECT 'account' AS kind, request_key, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS item_pos FROM ca
)
SELECT kind, request_key, page_no, CAST(item_pos AS INT) AS item_pos,
       CASE WHEN kind = 'upload' THEN json_extract_string(item, '$.contentDetails.videoId') ELSE json_extract_string(item, '$.id') END AS item_id,
       next_page_token
FROM it
