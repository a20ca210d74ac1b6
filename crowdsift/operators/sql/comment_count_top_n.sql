-- The five commenters with the most comments, ties to the smaller id.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT userId, count(*) AS comment_count FROM c GROUP BY userId
ORDER BY comment_count DESC, userId ASC LIMIT 5
