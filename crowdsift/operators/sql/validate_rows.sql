-- Rows of the keyed tables that break a required-field or length rule, with the broken columns.
WITH v AS (
  SELECT 'channels' AS table_name, channelId AS row_key,
         list_sort(list_filter([CASE WHEN channelId IS NULL OR length(channelId) > 40 THEN 'channelId' END,
                                CASE WHEN channelName IS NULL OR length(channelName) > 24 THEN 'channelName' END], lambda x: x IS NOT NULL)) AS failed
  FROM channels
  UNION ALL
  SELECT 'accounts', userId,
         list_sort(list_filter([CASE WHEN userId IS NULL OR length(userId) > 50 THEN 'userId' END,
                                CASE WHEN username IS NULL OR length(username) > 40 THEN 'username' END,
                                CASE WHEN createDate IS NULL THEN 'createDate' END,
                                CASE WHEN versionName IS NULL THEN 'versionName' END], lambda x: x IS NOT NULL))
  FROM accounts
  UNION ALL
  SELECT 'videos', videoId,
         list_sort(list_filter([CASE WHEN videoId IS NULL OR length(videoId) > 20 THEN 'videoId' END,
                                CASE WHEN title IS NULL THEN 'title' END,
                                CASE WHEN publishDate IS NULL THEN 'publishDate' END,
                                CASE WHEN channelId IS NULL OR length(channelId) > 40 THEN 'channelId' END,
                                CASE WHEN versionName IS NULL THEN 'versionName' END], lambda x: x IS NOT NULL))
  FROM videos
  UNION ALL
  SELECT 'comments', commentId,
         list_sort(list_filter([CASE WHEN commentId IS NULL OR length(commentId) > 50 THEN 'commentId' END,
                                CASE WHEN commenterId IS NULL OR length(commenterId) > 50 THEN 'commenterId' END,
                                CASE WHEN videoId IS NULL OR length(videoId) > 20 THEN 'videoId' END,
                                CASE WHEN isReply IS NULL THEN 'isReply' END,
                                CASE WHEN length(threadId) > 50 THEN 'threadId' END,
                                CASE WHEN publishDate IS NULL THEN 'publishDate' END,
                                CASE WHEN commentText IS NULL THEN 'commentText' END,
                                CASE WHEN versionName IS NULL THEN 'versionName' END], lambda x: x IS NOT NULL))
  FROM comments
  UNION ALL
  SELECT 'load_versions', versionName,
         list_sort(list_filter([CASE WHEN versionName IS NULL THEN 'versionName' END,
                                CASE WHEN createdAt IS NULL THEN 'createdAt' END], lambda x: x IS NOT NULL))
  FROM load_versions)
SELECT DISTINCT table_name, row_key, failed FROM v WHERE len(failed) > 0
