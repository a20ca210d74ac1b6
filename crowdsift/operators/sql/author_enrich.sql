-- Flattened comments with their author's account details; unknown authors dropped.
WITH ctx AS (SELECT * FROM thread_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1), ca AS (SELECT * FROM account_pages WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1),
th AS (SELECT fetched_at, page_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS t, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS tpos FROM ctx),
cm AS (SELECT fetched_at, page_no, tpos, -1 AS pos, json_extract_string(t, '$.snippet.videoId') AS videoId,
              CAST(NULL AS VARCHAR) AS threadId, json_extract(t, '$.snippet.topLevelComment') AS c FROM th
       UNION ALL
       SELECT fetched_at, page_no, tpos, pos, videoId, threadId, c FROM (
         SELECT fetched_at, page_no, tpos, json_extract_string(t, '$.snippet.videoId') AS videoId,
                json_extract_string(t, '$.id') AS threadId,
                unnest(CAST(json_extract(t, '$.replies.comments') AS JSON[])) AS c,
                unnest(generate_series(0, len(CAST(json_extract(t, '$.replies.comments') AS JSON[])) - 1)) AS pos FROM th)),
fl AS (SELECT json_extract_string(c, '$.id') AS commentId, videoId, threadId,
              coalesce(threadId <> '', false) AS is_reply,
              CASE WHEN json_type(json_extract(c, '$.snippet.authorChannelId')) = 'OBJECT' THEN json_extract_string(c, '$.snippet.authorChannelId.value') ELSE json_extract_string(c, '$.snippet.authorChannelId') END AS authorId,
              json_extract_string(c, '$.snippet.authorDisplayName') AS author_name,
              json_extract_string(c, '$.snippet.textOriginal') AS text,
              TRY_CAST(json_extract_string(c, '$.snippet.likeCount') AS INT) AS like_count,
              coalesce(try_strptime(json_extract_string(c, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(c, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(json_extract_string(c, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%MZ')) AS published_at,
              coalesce(try_strptime(json_extract_string(c, '$.snippet.updatedAt'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(c, '$.snippet.updatedAt'), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(json_extract_string(c, '$.snippet.updatedAt'), '%Y-%m-%dT%H:%MZ')) AS updated_at,
              fetched_at, page_no, tpos, pos
       FROM cm WHERE json_extract_string(c, '$.id') IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY json_extract_string(c, '$.id') ORDER BY fetched_at DESC, page_no DESC, tpos, pos) = 1),
ai AS (SELECT json_extract_string(item, '$.id') AS accountId, json_extract_string(item, '$.snippet.title') AS username,
              coalesce(try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(json_extract_string(item, '$.snippet.publishedAt'), '%Y-%m-%dT%H:%MZ')) AS author_created_at,
              CASE WHEN lower(json_extract_string(item, '$.statistics.hiddenSubscriberCount')) = 'true' THEN -1
                   WHEN regexp_full_match(json_extract_string(item, '$.statistics.subscriberCount'), '[+-]?[0-9]+')
                   THEN TRY_CAST(json_extract_string(item, '$.statistics.subscriberCount') AS INT) END AS author_sub_count,
              CASE WHEN regexp_full_match(json_extract_string(item, '$.statistics.videoCount'), '[+-]?[0-9]+')
                   THEN TRY_CAST(json_extract_string(item, '$.statistics.videoCount') AS INT) END AS author_video_count,
              fetched_at, page_no, pos
       FROM (SELECT fetched_at, page_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item, unnest(generate_series(0, len(CAST(json_extract(body, '$.items') AS JSON[])) - 1)) AS pos FROM ca)),
al AS (SELECT * FROM ai WHERE accountId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY fetched_at DESC, page_no DESC, pos) = 1)
SELECT fl.commentId, fl.videoId, fl.threadId, fl.authorId, fl.text, fl.published_at,
       al.author_created_at, al.author_sub_count, al.author_video_count
FROM fl JOIN al ON al.accountId = fl.authorId
