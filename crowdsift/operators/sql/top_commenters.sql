-- Ten busiest known accounts with more than three comments.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
n AS (SELECT userId, count(*) AS comment_count FROM c GROUP BY userId HAVING count(*) > 3)
SELECT n.userId, a.username, n.comment_count FROM n JOIN accounts a ON a.userId = n.userId
ORDER BY n.comment_count DESC, n.userId LIMIT 10
