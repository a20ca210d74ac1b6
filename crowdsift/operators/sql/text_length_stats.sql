-- Mean and sample spread of text length in code points.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT userId, avg(length(commentText)) AS mean_text_length,
       stddev_samp(length(commentText)) AS std_text_length, count(*) AS comment_count
FROM c GROUP BY userId HAVING count(*) >= 2
