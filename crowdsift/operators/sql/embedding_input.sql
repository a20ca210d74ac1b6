-- Numeric feature vector per user with NULLs filled by column medians.
WITH fj AS ({{feature_join}})
SELECT userId, [
  coalesce(CAST(comment_count AS DOUBLE), (SELECT coalesce(quantile_cont(comment_count, 0.5), 0) FROM fj)),
  coalesce(CAST(reply_count AS DOUBLE), (SELECT coalesce(quantile_cont(reply_count, 0.5), 0) FROM fj)),
  coalesce(CAST(toplevel_count AS DOUBLE), (SELECT coalesce(quantile_cont(toplevel_count, 0.5), 0) FROM fj)),
  coalesce(CAST(reply_ratio AS DOUBLE), (SELECT coalesce(quantile_cont(reply_ratio, 0.5), 0) FROM fj)),
  coalesce(CAST(mean_latency_minutes AS DOUBLE), (SELECT coalesce(quantile_cont(mean_latency_minutes, 0.5), 0) FROM fj)),
  coalesce(CAST(std_latency_minutes AS DOUBLE), (SELECT coalesce(quantile_cont(std_latency_minutes, 0.5), 0) FROM fj)),
  coalesce(CAST(valid_comment_count AS DOUBLE), (SELECT coalesce(quantile_cont(valid_comment_count, 0.5), 0) FROM fj)),
  coalesce(CAST(filtered_comment_count AS DOUBLE), (SELECT coalesce(quantile_cont(filtered_comment_count, 0.5), 0) FROM fj)),
  coalesce(CAST(latency_variance_score AS DOUBLE), (SELECT coalesce(quantile_cont(latency_variance_score, 0.5), 0) FROM fj)),
  coalesce(CAST(unique_channel_count AS DOUBLE), (SELECT coalesce(quantile_cont(unique_channel_count, 0.5), 0) FROM fj)),
  coalesce(CAST(mean_text_length AS DOUBLE), (SELECT coalesce(quantile_cont(mean_text_length, 0.5), 0) FROM fj)),
  coalesce(CAST(std_text_length AS DOUBLE), (SELECT coalesce(quantile_cont(std_text_length, 0.5), 0) FROM fj)),
  coalesce(CAST(max_duplicate_count AS DOUBLE), (SELECT coalesce(quantile_cont(max_duplicate_count, 0.5), 0) FROM fj)),
  coalesce(CAST(avg_duplicate_count AS DOUBLE), (SELECT coalesce(quantile_cont(avg_duplicate_count, 0.5), 0) FROM fj)),
  coalesce(CAST(total_duplicates AS DOUBLE), (SELECT coalesce(quantile_cont(total_duplicates, 0.5), 0) FROM fj)),
  coalesce(CAST(unique_comment_ratio AS DOUBLE), (SELECT coalesce(quantile_cont(unique_comment_ratio, 0.5), 0) FROM fj)),
  coalesce(CAST(circular_mean_hour AS DOUBLE), (SELECT coalesce(quantile_cont(circular_mean_hour, 0.5), 0) FROM fj)),
  coalesce(CAST(mean_hour_deviance AS DOUBLE), (SELECT coalesce(quantile_cont(mean_hour_deviance, 0.5), 0) FROM fj)),
  coalesce(CAST(std_hour_deviance AS DOUBLE), (SELECT coalesce(quantile_cont(std_hour_deviance, 0.5), 0) FROM fj))
] AS features FROM fj
