-- Ten lowest reply ratios, NULL ratios last.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
r AS (SELECT userId, count(*) FILTER (WHERE threadId IS NOT NULL) AS reply_count,
             count(*) FILTER (WHERE threadId IS NULL) AS toplevel_count FROM c GROUP BY userId)
SELECT userId, reply_count, toplevel_count, CAST(reply_count AS DOUBLE) / NULLIF(toplevel_count, 0) AS reply_ratio
FROM r ORDER BY reply_ratio ASC NULLS LAST, userId LIMIT 10
