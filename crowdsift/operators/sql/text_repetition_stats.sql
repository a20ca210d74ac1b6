-- Copies of each exact text per user, summarised per user.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
k AS (SELECT userId, commentText, count(*) AS copies FROM c GROUP BY userId, commentText)
SELECT userId, max(copies) AS max_duplicate_count,
       avg(copies) FILTER (WHERE copies > 1) AS avg_duplicate_count,
       CAST(coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS BIGINT) AS total_duplicates,
       count(*) / sum(copies) AS unique_comment_ratio,
       CAST(sum(copies) AS BIGINT) AS comment_count
FROM k GROUP BY userId HAVING sum(copies) >= 2
