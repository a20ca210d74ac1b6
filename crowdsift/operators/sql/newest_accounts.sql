-- Twenty newest accounts that have commented, with their comment counts.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
n AS (SELECT userId, count(*) AS comment_count FROM c GROUP BY userId)
SELECT a.userId, a.createDate, n.comment_count FROM accounts a JOIN n ON a.userId = n.userId
ORDER BY a.createDate DESC, a.userId LIMIT 20
