-- Texts each user posted more than once, with the number of copies.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT userId, commentText, count(*) AS copies FROM c GROUP BY userId, commentText HAVING count(*) > 1
