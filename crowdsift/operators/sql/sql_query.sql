-- Activity per channel: distinct comments, commenters and videos over comments on known videos.
WITH c AS (
  SELECT commentId, commenterId, videoId FROM comments
  QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1
)
SELECT v.channelId, count(DISTINCT c.commentId) AS comments, count(DISTINCT c.commenterId) AS commenters,
       count(DISTINCT c.videoId) AS videos
FROM c JOIN videos v ON v.videoId = c.videoId
GROUP BY v.channelId
HAVING count(DISTINCT c.commentId) >= 1
