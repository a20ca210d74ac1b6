-- Distinct repeated texts per user.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
d AS (SELECT userId, commentText FROM c GROUP BY userId, commentText HAVING count(*) > 1)
SELECT userId, count(*) AS repeated_texts FROM d GROUP BY userId
