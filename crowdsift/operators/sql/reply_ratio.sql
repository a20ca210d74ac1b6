-- Replies (threadId set), top-level comments and their ratio per commenter.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT userId,
       count(*) FILTER (WHERE threadId IS NOT NULL) AS reply_count,
       count(*) FILTER (WHERE threadId IS NULL) AS toplevel_count,
       CAST(count(*) FILTER (WHERE threadId IS NOT NULL) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE threadId IS NULL), 0) AS reply_ratio
FROM c GROUP BY userId
