-- NULL share per column and whether it is at most 0.5.
WITH fj AS ({{feature_join}})
SELECT 'comment_count' AS feature, count(*) FILTER (WHERE comment_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE comment_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'reply_count' AS feature, count(*) FILTER (WHERE reply_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE reply_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'toplevel_count' AS feature, count(*) FILTER (WHERE toplevel_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE toplevel_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'reply_ratio' AS feature, count(*) FILTER (WHERE reply_ratio IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE reply_ratio IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'account_creation_date' AS feature, count(*) FILTER (WHERE account_creation_date IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE account_creation_date IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'mean_latency_minutes' AS feature, count(*) FILTER (WHERE mean_latency_minutes IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE mean_latency_minutes IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'std_latency_minutes' AS feature, count(*) FILTER (WHERE std_latency_minutes IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE std_latency_minutes IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'valid_comment_count' AS feature, count(*) FILTER (WHERE valid_comment_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE valid_comment_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'filtered_comment_count' AS feature, count(*) FILTER (WHERE filtered_comment_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE filtered_comment_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'latency_variance_score' AS feature, count(*) FILTER (WHERE latency_variance_score IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE latency_variance_score IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'unique_channel_count' AS feature, count(*) FILTER (WHERE unique_channel_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE unique_channel_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'mean_text_length' AS feature, count(*) FILTER (WHERE mean_text_length IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE mean_text_length IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'std_text_length' AS feature, count(*) FILTER (WHERE std_text_length IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE std_text_length IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'max_duplicate_count' AS feature, count(*) FILTER (WHERE max_duplicate_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE max_duplicate_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'avg_duplicate_count' AS feature, count(*) FILTER (WHERE avg_duplicate_count IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE avg_duplicate_count IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'total_duplicates' AS feature, count(*) FILTER (WHERE total_duplicates IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE total_duplicates IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'unique_comment_ratio' AS feature, count(*) FILTER (WHERE unique_comment_ratio IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE unique_comment_ratio IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'circular_mean_hour' AS feature, count(*) FILTER (WHERE circular_mean_hour IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE circular_mean_hour IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'mean_hour_deviance' AS feature, count(*) FILTER (WHERE mean_hour_deviance IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE mean_hour_deviance IS NULL) / count(*) <= 0.5 AS kept FROM fj
UNION ALL
SELECT 'std_hour_deviance' AS feature, count(*) FILTER (WHERE std_hour_deviance IS NULL) / count(*) AS null_fraction, count(*) FILTER (WHERE std_hour_deviance IS NULL) / count(*) <= 0.5 AS kept FROM fj
