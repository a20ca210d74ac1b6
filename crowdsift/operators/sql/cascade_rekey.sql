-- Every comment row with its commenter id rewritten to the account id's upper-case form.
SELECT c.commentId, coalesce(m.new_id, c.commenterId) AS commenterId, c.updatedAt
FROM comments c LEFT JOIN (SELECT DISTINCT userId AS old_id, upper(userId) AS new_id FROM accounts) m
  ON c.commenterId = m.old_id
