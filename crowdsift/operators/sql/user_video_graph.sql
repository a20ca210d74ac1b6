-- Distinct user-video edges of the current comments.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT DISTINCT userId, videoId FROM c
