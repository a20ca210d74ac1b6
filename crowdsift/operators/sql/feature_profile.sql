-- Per column of the feature matrix: count, NULLs and numeric summary.
WITH fj AS ({{feature_join}})
SELECT 'comment_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE comment_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE comment_count IS NULL) / count(*)) AS null_pct, avg(comment_count) AS mean, stddev_samp(comment_count) AS std, CAST(min(comment_count) AS DOUBLE) AS min, CAST(max(comment_count) AS DOUBLE) AS max, quantile_cont(comment_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'reply_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE reply_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE reply_count IS NULL) / count(*)) AS null_pct, avg(reply_count) AS mean, stddev_samp(reply_count) AS std, CAST(min(reply_count) AS DOUBLE) AS min, CAST(max(reply_count) AS DOUBLE) AS max, quantile_cont(reply_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'toplevel_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE toplevel_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE toplevel_count IS NULL) / count(*)) AS null_pct, avg(toplevel_count) AS mean, stddev_samp(toplevel_count) AS std, CAST(min(toplevel_count) AS DOUBLE) AS min, CAST(max(toplevel_count) AS DOUBLE) AS max, quantile_cont(toplevel_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'reply_ratio' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE reply_ratio IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE reply_ratio IS NULL) / count(*)) AS null_pct, avg(reply_ratio) AS mean, stddev_samp(reply_ratio) AS std, CAST(min(reply_ratio) AS DOUBLE) AS min, CAST(max(reply_ratio) AS DOUBLE) AS max, quantile_cont(reply_ratio, 0.5) AS median FROM fj
UNION ALL
SELECT 'mean_latency_minutes' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE mean_latency_minutes IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE mean_latency_minutes IS NULL) / count(*)) AS null_pct, avg(mean_latency_minutes) AS mean, stddev_samp(mean_latency_minutes) AS std, CAST(min(mean_latency_minutes) AS DOUBLE) AS min, CAST(max(mean_latency_minutes) AS DOUBLE) AS max, quantile_cont(mean_latency_minutes, 0.5) AS median FROM fj
UNION ALL
SELECT 'std_latency_minutes' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE std_latency_minutes IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE std_latency_minutes IS NULL) / count(*)) AS null_pct, avg(std_latency_minutes) AS mean, stddev_samp(std_latency_minutes) AS std, CAST(min(std_latency_minutes) AS DOUBLE) AS min, CAST(max(std_latency_minutes) AS DOUBLE) AS max, quantile_cont(std_latency_minutes, 0.5) AS median FROM fj
UNION ALL
SELECT 'valid_comment_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE valid_comment_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE valid_comment_count IS NULL) / count(*)) AS null_pct, avg(valid_comment_count) AS mean, stddev_samp(valid_comment_count) AS std, CAST(min(valid_comment_count) AS DOUBLE) AS min, CAST(max(valid_comment_count) AS DOUBLE) AS max, quantile_cont(valid_comment_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'filtered_comment_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE filtered_comment_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE filtered_comment_count IS NULL) / count(*)) AS null_pct, avg(filtered_comment_count) AS mean, stddev_samp(filtered_comment_count) AS std, CAST(min(filtered_comment_count) AS DOUBLE) AS min, CAST(max(filtered_comment_count) AS DOUBLE) AS max, quantile_cont(filtered_comment_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'latency_variance_score' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE latency_variance_score IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE latency_variance_score IS NULL) / count(*)) AS null_pct, avg(latency_variance_score) AS mean, stddev_samp(latency_variance_score) AS std, CAST(min(latency_variance_score) AS DOUBLE) AS min, CAST(max(latency_variance_score) AS DOUBLE) AS max, quantile_cont(latency_variance_score, 0.5) AS median FROM fj
UNION ALL
SELECT 'unique_channel_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE unique_channel_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE unique_channel_count IS NULL) / count(*)) AS null_pct, avg(unique_channel_count) AS mean, stddev_samp(unique_channel_count) AS std, CAST(min(unique_channel_count) AS DOUBLE) AS min, CAST(max(unique_channel_count) AS DOUBLE) AS max, quantile_cont(unique_channel_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'mean_text_length' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE mean_text_length IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE mean_text_length IS NULL) / count(*)) AS null_pct, avg(mean_text_length) AS mean, stddev_samp(mean_text_length) AS std, CAST(min(mean_text_length) AS DOUBLE) AS min, CAST(max(mean_text_length) AS DOUBLE) AS max, quantile_cont(mean_text_length, 0.5) AS median FROM fj
UNION ALL
SELECT 'std_text_length' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE std_text_length IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE std_text_length IS NULL) / count(*)) AS null_pct, avg(std_text_length) AS mean, stddev_samp(std_text_length) AS std, CAST(min(std_text_length) AS DOUBLE) AS min, CAST(max(std_text_length) AS DOUBLE) AS max, quantile_cont(std_text_length, 0.5) AS median FROM fj
UNION ALL
SELECT 'max_duplicate_count' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE max_duplicate_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE max_duplicate_count IS NULL) / count(*)) AS null_pct, avg(max_duplicate_count) AS mean, stddev_samp(max_duplicate_count) AS std, CAST(min(max_duplicate_count) AS DOUBLE) AS min, CAST(max(max_duplicate_count) AS DOUBLE) AS max, quantile_cont(max_duplicate_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'avg_duplicate_count' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE avg_duplicate_count IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE avg_duplicate_count IS NULL) / count(*)) AS null_pct, avg(avg_duplicate_count) AS mean, stddev_samp(avg_duplicate_count) AS std, CAST(min(avg_duplicate_count) AS DOUBLE) AS min, CAST(max(avg_duplicate_count) AS DOUBLE) AS max, quantile_cont(avg_duplicate_count, 0.5) AS median FROM fj
UNION ALL
SELECT 'total_duplicates' AS feature, 'bigint' AS dtype, count(*) AS count, count(*) FILTER (WHERE total_duplicates IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE total_duplicates IS NULL) / count(*)) AS null_pct, avg(total_duplicates) AS mean, stddev_samp(total_duplicates) AS std, CAST(min(total_duplicates) AS DOUBLE) AS min, CAST(max(total_duplicates) AS DOUBLE) AS max, quantile_cont(total_duplicates, 0.5) AS median FROM fj
UNION ALL
SELECT 'unique_comment_ratio' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE unique_comment_ratio IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE unique_comment_ratio IS NULL) / count(*)) AS null_pct, avg(unique_comment_ratio) AS mean, stddev_samp(unique_comment_ratio) AS std, CAST(min(unique_comment_ratio) AS DOUBLE) AS min, CAST(max(unique_comment_ratio) AS DOUBLE) AS max, quantile_cont(unique_comment_ratio, 0.5) AS median FROM fj
UNION ALL
SELECT 'circular_mean_hour' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE circular_mean_hour IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE circular_mean_hour IS NULL) / count(*)) AS null_pct, avg(circular_mean_hour) AS mean, stddev_samp(circular_mean_hour) AS std, CAST(min(circular_mean_hour) AS DOUBLE) AS min, CAST(max(circular_mean_hour) AS DOUBLE) AS max, quantile_cont(circular_mean_hour, 0.5) AS median FROM fj
UNION ALL
SELECT 'mean_hour_deviance' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE mean_hour_deviance IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE mean_hour_deviance IS NULL) / count(*)) AS null_pct, avg(mean_hour_deviance) AS mean, stddev_samp(mean_hour_deviance) AS std, CAST(min(mean_hour_deviance) AS DOUBLE) AS min, CAST(max(mean_hour_deviance) AS DOUBLE) AS max, quantile_cont(mean_hour_deviance, 0.5) AS median FROM fj
UNION ALL
SELECT 'std_hour_deviance' AS feature, 'double' AS dtype, count(*) AS count, count(*) FILTER (WHERE std_hour_deviance IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE std_hour_deviance IS NULL) / count(*)) AS null_pct, avg(std_hour_deviance) AS mean, stddev_samp(std_hour_deviance) AS std, CAST(min(std_hour_deviance) AS DOUBLE) AS min, CAST(max(std_hour_deviance) AS DOUBLE) AS max, quantile_cont(std_hour_deviance, 0.5) AS median FROM fj
UNION ALL
SELECT 'account_creation_date' AS feature, 'timestamp' AS dtype, count(*) AS count, count(*) FILTER (WHERE account_creation_date IS NULL) AS null_count, printf('%.2f%%', 100.0 * count(*) FILTER (WHERE account_creation_date IS NULL) / count(*)) AS null_pct, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS median FROM fj
