-- Creation time of every account that has commented.
SELECT a.userId, a.createDate AS account_creation_date
FROM accounts a WHERE a.userId IN (SELECT commenterId FROM comments)
