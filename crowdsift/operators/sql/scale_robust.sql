-- Comment counts scaled by median and interquartile range.
WITH d AS ({{comment_count}}),
s AS (SELECT quantile_cont(comment_count, 0.5) AS med,
             coalesce(nullif(quantile_cont(comment_count, 0.75) - quantile_cont(comment_count, 0.25), 0), 1) AS iqr FROM d)
SELECT userId, (comment_count - med) / iqr AS comment_count FROM d, s
