-- Per numeric feature column: mean, sample std, min, max and NULL count.
WITH fj AS ({{feature_join}})
SELECT 'comment_count' AS feature, avg(comment_count) AS mean, stddev_samp(comment_count) AS std, CAST(min(comment_count) AS DOUBLE) AS min, CAST(max(comment_count) AS DOUBLE) AS max, count(*) FILTER (WHERE comment_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'reply_count' AS feature, avg(reply_count) AS mean, stddev_samp(reply_count) AS std, CAST(min(reply_count) AS DOUBLE) AS min, CAST(max(reply_count) AS DOUBLE) AS max, count(*) FILTER (WHERE reply_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'toplevel_count' AS feature, avg(toplevel_count) AS mean, stddev_samp(toplevel_count) AS std, CAST(min(toplevel_count) AS DOUBLE) AS min, CAST(max(toplevel_count) AS DOUBLE) AS max, count(*) FILTER (WHERE toplevel_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'reply_ratio' AS feature, avg(reply_ratio) AS mean, stddev_samp(reply_ratio) AS std, CAST(min(reply_ratio) AS DOUBLE) AS min, CAST(max(reply_ratio) AS DOUBLE) AS max, count(*) FILTER (WHERE reply_ratio IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'mean_latency_minutes' AS feature, avg(mean_latency_minutes) AS mean, stddev_samp(mean_latency_minutes) AS std, CAST(min(mean_latency_minutes) AS DOUBLE) AS min, CAST(max(mean_latency_minutes) AS DOUBLE) AS max, count(*) FILTER (WHERE mean_latency_minutes IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'std_latency_minutes' AS feature, avg(std_latency_minutes) AS mean, stddev_samp(std_latency_minutes) AS std, CAST(min(std_latency_minutes) AS DOUBLE) AS min, CAST(max(std_latency_minutes) AS DOUBLE) AS max, count(*) FILTER (WHERE std_latency_minutes IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'valid_comment_count' AS feature, avg(valid_comment_count) AS mean, stddev_samp(valid_comment_count) AS std, CAST(min(valid_comment_count) AS DOUBLE) AS min, CAST(max(valid_comment_count) AS DOUBLE) AS max, count(*) FILTER (WHERE valid_comment_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'filtered_comment_count' AS feature, avg(filtered_comment_count) AS mean, stddev_samp(filtered_comment_count) AS std, CAST(min(filtered_comment_count) AS DOUBLE) AS min, CAST(max(filtered_comment_count) AS DOUBLE) AS max, count(*) FILTER (WHERE filtered_comment_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'latency_variance_score' AS feature, avg(latency_variance_score) AS mean, stddev_samp(latency_variance_score) AS std, CAST(min(latency_variance_score) AS DOUBLE) AS min, CAST(max(latency_variance_score) AS DOUBLE) AS max, count(*) FILTER (WHERE latency_variance_score IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'unique_channel_count' AS feature, avg(unique_channel_count) AS mean, stddev_samp(unique_channel_count) AS std, CAST(min(unique_channel_count) AS DOUBLE) AS min, CAST(max(unique_channel_count) AS DOUBLE) AS max, count(*) FILTER (WHERE unique_channel_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'mean_text_length' AS feature, avg(mean_text_length) AS mean, stddev_samp(mean_text_length) AS std, CAST(min(mean_text_length) AS DOUBLE) AS min, CAST(max(mean_text_length) AS DOUBLE) AS max, count(*) FILTER (WHERE mean_text_length IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'std_text_length' AS feature, avg(std_text_length) AS mean, stddev_samp(std_text_length) AS std, CAST(min(std_text_length) AS DOUBLE) AS min, CAST(max(std_text_length) AS DOUBLE) AS max, count(*) FILTER (WHERE std_text_length IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'max_duplicate_count' AS feature, avg(max_duplicate_count) AS mean, stddev_samp(max_duplicate_count) AS std, CAST(min(max_duplicate_count) AS DOUBLE) AS min, CAST(max(max_duplicate_count) AS DOUBLE) AS max, count(*) FILTER (WHERE max_duplicate_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'avg_duplicate_count' AS feature, avg(avg_duplicate_count) AS mean, stddev_samp(avg_duplicate_count) AS std, CAST(min(avg_duplicate_count) AS DOUBLE) AS min, CAST(max(avg_duplicate_count) AS DOUBLE) AS max, count(*) FILTER (WHERE avg_duplicate_count IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'total_duplicates' AS feature, avg(total_duplicates) AS mean, stddev_samp(total_duplicates) AS std, CAST(min(total_duplicates) AS DOUBLE) AS min, CAST(max(total_duplicates) AS DOUBLE) AS max, count(*) FILTER (WHERE total_duplicates IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'unique_comment_ratio' AS feature, avg(unique_comment_ratio) AS mean, stddev_samp(unique_comment_ratio) AS std, CAST(min(unique_comment_ratio) AS DOUBLE) AS min, CAST(max(unique_comment_ratio) AS DOUBLE) AS max, count(*) FILTER (WHERE unique_comment_ratio IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'circular_mean_hour' AS feature, avg(circular_mean_hour) AS mean, stddev_samp(circular_mean_hour) AS std, CAST(min(circular_mean_hour) AS DOUBLE) AS min, CAST(max(circular_mean_hour) AS DOUBLE) AS max, count(*) FILTER (WHERE circular_mean_hour IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'mean_hour_deviance' AS feature, avg(mean_hour_deviance) AS mean, stddev_samp(mean_hour_deviance) AS std, CAST(min(mean_hour_deviance) AS DOUBLE) AS min, CAST(max(mean_hour_deviance) AS DOUBLE) AS max, count(*) FILTER (WHERE mean_hour_deviance IS NULL) AS null_count FROM fj
UNION ALL
SELECT 'std_hour_deviance' AS feature, avg(std_hour_deviance) AS mean, stddev_samp(std_hour_deviance) AS std, CAST(min(std_hour_deviance) AS DOUBLE) AS min, CAST(max(std_hour_deviance) AS DOUBLE) AS max, count(*) FILTER (WHERE std_hour_deviance IS NULL) AS null_count FROM fj
