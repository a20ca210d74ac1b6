-- Upload items of each channel handle's uploads playlist, every counted page.
WITH cc AS (SELECT * FROM channel_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), cu AS (SELECT * FROM upload_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1),
ch AS (SELECT request_key AS handle, arg_min(json_extract(body, '$.items[0]'), page_no) AS item FROM cc
            WHERE len(CAST(json_extract(body, '$.items') AS JSON[])) > 0 GROUP BY request_key),
pl AS (SELECT handle, json_extract_string(item, '$.id') AS channelId,
              json_extract_string(item, '$.contentDetails.relatedPlaylists.uploads') AS playlistId FROM ch),
up AS (SELECT request_key AS playlistId, page_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM cu)
SELECT pl.handle, pl.channelId, pl.playlistId, up.page_no,
       json_extract_string(up.item, '$.contentDetails.videoId') AS videoId,
       coalesce(try_strptime(json_extract_string(up.item, '$.contentDetails.videoPublishedAt'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(up.item, '$.contentDetails.videoPublishedAt'), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(json_extract_string(up.item, '$.contentDetails.videoPublishedAt'), '%Y-%m-%dT%H:%MZ')) AS video_published_at,
       json_extract_string(up.item, '$.snippet.title') AS title
FROM pl JOIN up ON up.playlistId = pl.playlistId
