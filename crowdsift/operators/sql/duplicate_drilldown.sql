-- Repeated texts of the user who repeats the most distinct texts.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
d AS (SELECT userId, commentText, count(*) AS copies FROM c GROUP BY userId, commentText HAVING count(*) > 1),
top AS (SELECT userId FROM d GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 1)
SELECT userId, commentText, copies FROM d WHERE userId IN (SELECT userId FROM top)
