-- ln(n) / (sample std + 0.1) over each user's latencies >= 0, n >= 2.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
l AS (SELECT c.userId, (epoch_us(c.publishDate) - epoch_us(v.publishDate)) / 60000000.0 AS lat
      FROM c JOIN videos v ON c.videoId = v.videoId)
SELECT userId, ln(count(*)) / (stddev_samp(lat) + 0.1) AS latency_variance_score
FROM l WHERE lat >= 0 GROUP BY userId HAVING count(*) >= 2
