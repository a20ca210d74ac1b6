-- Current comments when the first write of each key wins.
SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1
