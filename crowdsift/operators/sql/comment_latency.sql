-- Latency statistics over latencies >= 0, with valid and negative counts.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
l AS (SELECT c.userId, (epoch_us(c.publishDate) - epoch_us(v.publishDate)) / 60000000.0 AS lat
      FROM c JOIN videos v ON c.videoId = v.videoId)
SELECT userId,
       avg(lat) FILTER (WHERE lat >= 0) AS mean_latency_minutes,
       stddev_samp(lat) FILTER (WHERE lat >= 0) AS std_latency_minutes,
       count(*) FILTER (WHERE lat >= 0) AS valid_comment_count,
       count(*) FILTER (WHERE lat < 0) AS filtered_comment_count
FROM l GROUP BY userId
HAVING count(*) FILTER (WHERE lat >= 0) >= 2
