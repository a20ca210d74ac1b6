-- Distinct channels per commenter over comments on known videos.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT c.userId, count(DISTINCT v.channelId) AS unique_channel_count, count(*) AS comment_count
FROM c JOIN videos v ON c.videoId = v.videoId
GROUP BY c.userId HAVING count(*) >= 2
