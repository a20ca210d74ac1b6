-- Quartiles, 1.5 IQR whiskers and outliers of the steady-delay score per class.
WITH s AS (SELECT userId, -latency_variance_score AS anomaly_score FROM ({{comment_latency_variance_score}})),
l AS (SELECT userId, anomaly_score, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.1) FROM s) AS is_anomaly FROM s),
q AS (SELECT is_anomaly, quantile_cont(anomaly_score, 0.25) AS q1, quantile_cont(anomaly_score, 0.5) AS median,
             quantile_cont(anomaly_score, 0.75) AS q3, count(*) AS users FROM l GROUP BY is_anomaly),
w AS (SELECT q.is_anomaly,
             min(l.anomaly_score) FILTER (WHERE l.anomaly_score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(l.anomaly_score) FILTER (WHERE l.anomaly_score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM l JOIN q ON l.is_anomaly = q.is_anomaly GROUP BY q.is_anomaly)
SELECT q.is_anomaly, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM l WHERE l.is_anomaly = q.is_anomaly AND (l.anomaly_score < w.whisker_low OR l.anomaly_score > w.whisker_high)) AS outliers,
       q.users
FROM q JOIN w ON q.is_anomaly = w.is_anomaly
