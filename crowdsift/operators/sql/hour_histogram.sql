-- Hour histograms of three cohorts of 200 users ranked by activity.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
r AS (SELECT userId, row_number() OVER (ORDER BY count(*) DESC, userId) AS rk FROM c GROUP BY userId)
SELECT CAST((r.rk - 1) // 200 + 1 AS INT) AS cohort, c.userId, CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) AS hour, count(*) AS comment_count
FROM c JOIN r ON c.userId = r.userId WHERE r.rk <= 600 GROUP BY ALL
