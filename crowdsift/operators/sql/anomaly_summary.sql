-- Normal and anomalous counts under the steady-delay score.
WITH s AS (SELECT userId, -latency_variance_score AS anomaly_score FROM ({{comment_latency_variance_score}})),
l AS (SELECT userId, anomaly_score, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.1) FROM s) AS is_anomaly FROM s)
SELECT count(*) FILTER (WHERE NOT is_anomaly) AS normal_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_pct
FROM l
