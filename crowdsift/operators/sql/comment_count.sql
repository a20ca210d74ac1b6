-- Comments per commenter, first write of each comment.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT userId, count(*) AS comment_count FROM c GROUP BY userId
