-- The ten matrix features whose class means differ most under the steady-delay score.
WITH s AS (SELECT userId, -latency_variance_score AS anomaly_score FROM ({{comment_latency_variance_score}})),
l AS (SELECT userId, anomaly_score, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.1) FROM s) AS is_anomaly FROM s),
fj AS ({{feature_join}}),
j AS (SELECT fj.*, l.is_anomaly FROM fj JOIN l ON fj.userId = l.userId),
m AS (
  SELECT 'comment_count' AS feature, avg(comment_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(comment_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'reply_count' AS feature, avg(reply_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(reply_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'toplevel_count' AS feature, avg(toplevel_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(toplevel_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'reply_ratio' AS feature, avg(reply_ratio) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(reply_ratio) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'mean_latency_minutes' AS feature, avg(mean_latency_minutes) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(mean_latency_minutes) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'std_latency_minutes' AS feature, avg(std_latency_minutes) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(std_latency_minutes) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'valid_comment_count' AS feature, avg(valid_comment_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(valid_comment_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'filtered_comment_count' AS feature, avg(filtered_comment_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(filtered_comment_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'latency_variance_score' AS feature, avg(latency_variance_score) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(latency_variance_score) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'unique_channel_count' AS feature, avg(unique_channel_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(unique_channel_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'mean_text_length' AS feature, avg(mean_text_length) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(mean_text_length) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'std_text_length' AS feature, avg(std_text_length) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(std_text_length) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'max_duplicate_count' AS feature, avg(max_duplicate_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(max_duplicate_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'avg_duplicate_count' AS feature, avg(avg_duplicate_count) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(avg_duplicate_count) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'total_duplicates' AS feature, avg(total_duplicates) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(total_duplicates) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'unique_comment_ratio' AS feature, avg(unique_comment_ratio) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(unique_comment_ratio) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'circular_mean_hour' AS feature, avg(circular_mean_hour) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(circular_mean_hour) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'mean_hour_deviance' AS feature, avg(mean_hour_deviance) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(mean_hour_deviance) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
  UNION ALL
  SELECT 'std_hour_deviance' AS feature, avg(std_hour_deviance) FILTER (WHERE is_anomaly) AS anomaly_mean, avg(std_hour_deviance) FILTER (WHERE NOT is_anomaly) AS normal_mean FROM j
)
SELECT feature, anomaly_mean, normal_mean, abs(anomaly_mean - normal_mean) AS difference FROM m
WHERE anomaly_mean IS NOT NULL AND normal_mean IS NOT NULL ORDER BY difference DESC, feature LIMIT 10
