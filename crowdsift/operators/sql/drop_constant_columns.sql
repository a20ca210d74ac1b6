-- Per numeric feature column: whether its non-NULL values are all equal.
WITH fj AS ({{feature_join}})
SELECT 'comment_count' AS feature, coalesce(min(comment_count) = max(comment_count), true) AS constant FROM fj
UNION ALL
SELECT 'reply_count' AS feature, coalesce(min(reply_count) = max(reply_count), true) AS constant FROM fj
UNION ALL
SELECT 'toplevel_count' AS feature, coalesce(min(toplevel_count) = max(toplevel_count), true) AS constant FROM fj
UNION ALL
SELECT 'reply_ratio' AS feature, coalesce(min(reply_ratio) = max(reply_ratio), true) AS constant FROM fj
UNION ALL
SELECT 'mean_latency_minutes' AS feature, coalesce(min(mean_latency_minutes) = max(mean_latency_minutes), true) AS constant FROM fj
UNION ALL
SELECT 'std_latency_minutes' AS feature, coalesce(min(std_latency_minutes) = max(std_latency_minutes), true) AS constant FROM fj
UNION ALL
SELECT 'valid_comment_count' AS feature, coalesce(min(valid_comment_count) = max(valid_comment_count), true) AS constant FROM fj
UNION ALL
SELECT 'filtered_comment_count' AS feature, coalesce(min(filtered_comment_count) = max(filtered_comment_count), true) AS constant FROM fj
UNION ALL
SELECT 'latency_variance_score' AS feature, coalesce(min(latency_variance_score) = max(latency_variance_score), true) AS constant FROM fj
UNION ALL
SELECT 'unique_channel_count' AS feature, coalesce(min(unique_channel_count) = max(unique_channel_count), true) AS constant FROM fj
UNION ALL
SELECT 'mean_text_length' AS feature, coalesce(min(mean_text_length) = max(mean_text_length), true) AS constant FROM fj
UNION ALL
SELECT 'std_text_length' AS feature, coalesce(min(std_text_length) = max(std_text_length), true) AS constant FROM fj
UNION ALL
SELECT 'max_duplicate_count' AS feature, coalesce(min(max_duplicate_count) = max(max_duplicate_count), true) AS constant FROM fj
UNION ALL
SELECT 'avg_duplicate_count' AS feature, coalesce(min(avg_duplicate_count) = max(avg_duplicate_count), true) AS constant FROM fj
UNION ALL
SELECT 'total_duplicates' AS feature, coalesce(min(total_duplicates) = max(total_duplicates), true) AS constant FROM fj
UNION ALL
SELECT 'unique_comment_ratio' AS feature, coalesce(min(unique_comment_ratio) = max(unique_comment_ratio), true) AS constant FROM fj
UNION ALL
SELECT 'circular_mean_hour' AS feature, coalesce(min(circular_mean_hour) = max(circular_mean_hour), true) AS constant FROM fj
UNION ALL
SELECT 'mean_hour_deviance' AS feature, coalesce(min(mean_hour_deviance) = max(mean_hour_deviance), true) AS constant FROM fj
UNION ALL
SELECT 'std_hour_deviance' AS feature, coalesce(min(std_hour_deviance) = max(std_hour_deviance), true) AS constant FROM fj
