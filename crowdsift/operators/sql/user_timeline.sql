-- Daily comment counts of the 50 busiest users.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
t AS (SELECT userId FROM c GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 50)
SELECT userId, make_timestamp(CAST(floor(epoch_us(publishDate) / 86400000000) AS BIGINT) * 86400000000) AS bin_start,
       count(*) AS comment_count
FROM c WHERE userId IN (SELECT userId FROM t) GROUP BY ALL
