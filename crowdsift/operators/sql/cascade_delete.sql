-- Comments removed with the hidden-subscriber accounts, and replies to removed comments, by depth.
WITH RECURSIVE d(commentId, depth) AS (
  SELECT DISTINCT commentId, 0 FROM comments
  WHERE commenterId IN (SELECT userId FROM accounts WHERE subCount = -1)
  UNION
  SELECT DISTINCT c.commentId, d.depth + 1 FROM comments c JOIN d ON c.threadId = d.commentId
  WHERE d.depth < 50)
SELECT commentId, CAST(min(depth) AS INT) AS depth FROM d GROUP BY commentId
