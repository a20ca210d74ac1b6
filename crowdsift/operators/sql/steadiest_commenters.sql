-- Twenty users with the steadiest delay in seconds (more than two comments, positive mean).
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
l AS (SELECT c.userId, (epoch_us(c.publishDate) - epoch_us(v.publishDate)) / 1000000.0 AS lat
      FROM c JOIN videos v ON c.videoId = v.videoId)
SELECT userId, avg(lat) AS mean_latency_seconds, stddev_samp(lat) AS std_latency_seconds, count(*) AS comment_count
FROM l GROUP BY userId HAVING count(*) > 2 AND avg(lat) > 0
ORDER BY std_latency_seconds, userId LIMIT 20
