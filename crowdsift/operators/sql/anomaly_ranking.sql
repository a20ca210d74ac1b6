-- Steady-delay score ranking: rank 1 most anomalous, ties share their average position.
WITH s AS (SELECT userId, -latency_variance_score AS anomaly_score FROM ({{comment_latency_variance_score}})),
l AS (SELECT userId, anomaly_score, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.1) FROM s) AS is_anomaly FROM s)
SELECT userId, anomaly_score, is_anomaly,
       (rank() OVER (ORDER BY anomaly_score) + count(*) OVER (PARTITION BY anomaly_score) - 1 + rank() OVER (ORDER BY anomaly_score)) / 2.0 AS anomaly_rank
FROM l
