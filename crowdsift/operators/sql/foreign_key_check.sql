-- References between keyed tables that point at nothing; NULL references pass.
SELECT DISTINCT 'accounts' AS table_name, userId AS row_key, 'versionName' AS column_name, versionName AS missing_value
FROM accounts WHERE versionName IS NOT NULL AND versionName NOT IN (SELECT versionName FROM load_versions WHERE versionName IS NOT NULL)
UNION
SELECT DISTINCT 'videos', videoId, 'versionName', versionName
FROM videos WHERE versionName IS NOT NULL AND versionName NOT IN (SELECT versionName FROM load_versions WHERE versionName IS NOT NULL)
UNION
SELECT DISTINCT 'comments', commentId, 'versionName', versionName
FROM comments WHERE versionName IS NOT NULL AND versionName NOT IN (SELECT versionName FROM load_versions WHERE versionName IS NOT NULL)
UNION
SELECT DISTINCT 'videos', videoId, 'channelId', channelId
FROM videos WHERE channelId IS NOT NULL AND channelId NOT IN (SELECT channelId FROM channels WHERE channelId IS NOT NULL)
UNION
SELECT DISTINCT 'comments', commentId, 'commenterId', commenterId
FROM comments WHERE commenterId IS NOT NULL AND commenterId NOT IN (SELECT userId FROM accounts WHERE userId IS NOT NULL)
UNION
SELECT DISTINCT 'comments', commentId, 'videoId', videoId
FROM comments WHERE videoId IS NOT NULL AND videoId NOT IN (SELECT videoId FROM videos WHERE videoId IS NOT NULL)
UNION
SELECT DISTINCT 'comments', commentId, 'threadId', threadId
FROM comments WHERE threadId IS NOT NULL AND threadId NOT IN (SELECT commentId FROM comments WHERE commentId IS NOT NULL)
