-- Pairs commenting on one video within 60 minutes of each other, on at least three videos.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
p AS (SELECT DISTINCT a.userId AS userId1, b.userId AS userId2, a.videoId
      FROM c a JOIN c b ON a.videoId = b.videoId AND a.userId < b.userId
       AND abs(epoch_us(a.publishDate) - epoch_us(b.publishDate)) <= 3600000000)
SELECT userId1, userId2, count(*) AS coCommentCount, list_sort(list(videoId)) AS sharedVideos
FROM p GROUP BY userId1, userId2 HAVING count(*) >= 3
