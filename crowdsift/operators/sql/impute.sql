-- Latency columns of the matrix with NULLs replaced by the column median.
WITH fj AS ({{feature_join}})
SELECT userId,
  coalesce(CAST(mean_latency_minutes AS DOUBLE), (SELECT quantile_cont(mean_latency_minutes, 0.5) FROM fj)) AS mean_latency_minutes,
  coalesce(CAST(std_latency_minutes AS DOUBLE), (SELECT quantile_cont(std_latency_minutes, 0.5) FROM fj)) AS std_latency_minutes,
  coalesce(CAST(valid_comment_count AS DOUBLE), (SELECT quantile_cont(valid_comment_count, 0.5) FROM fj)) AS valid_comment_count,
  coalesce(CAST(filtered_comment_count AS DOUBLE), (SELECT quantile_cont(filtered_comment_count, 0.5) FROM fj)) AS filtered_comment_count
FROM fj
