-- Twenty users with the smallest positive mean delay in minutes (more than one comment).
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
l AS (SELECT c.userId, (epoch_us(c.publishDate) - epoch_us(v.publishDate)) / 60000000.0 AS lat
      FROM c JOIN videos v ON c.videoId = v.videoId)
SELECT userId, avg(lat) AS mean_latency, stddev_samp(lat) AS std_latency, count(*) AS comment_count
FROM l GROUP BY userId HAVING count(*) > 1 AND avg(lat) > 0
ORDER BY mean_latency, userId LIMIT 20
