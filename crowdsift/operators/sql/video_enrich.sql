-- Details of every uploaded video that the video pages describe.
WITH cc AS (SELECT * FROM channel_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), cu AS (SELECT * FROM upload_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), cv AS (SELECT * FROM video_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1),
ch AS (SELECT request_key AS handle, arg_min(json_extract(body, '$.items[0]'), page_no) AS item FROM cc
            WHERE len(CAST(json_extract(body, '$.items') AS JSON[])) > 0 GROUP BY request_key),
pl AS (SELECT handle, json_extract_string(item, '$.id') AS channelId,
              json_extract_string(item, '$.contentDetails.relatedPlaylists.uploads') AS playlistId FROM ch),
up AS (SELECT request_key AS playlistId, page_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM cu),
ids AS (SELECT DISTINCT json_extract_string(up.item, '$.contentDetails.videoId') AS videoId FROM pl JOIN up ON up.playlistId = pl.playlistId),
vi AS (SELECT json_extract_string(item, '$.id') AS videoId, json_extract_string(item, '$.snippet.title') AS title,
              coalesce(try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%MZ')) AS publishDate,
              json_extract_string(item, '$.snippet.channelId') AS channelId,
              json_extract_string(item, '$.snippet.channelTitle') AS channelName, fetched_at, page_no
       FROM (SELECT fetched_at, page_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM cv)),
vl AS (SELECT * FROM vi WHERE videoId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY videoId ORDER BY fetched_at DESC, page_no DESC) = 1)
SELECT videoId, title, publishDate, channelId, channelName FROM vl WHERE videoId IN (SELECT videoId FROM ids)
