-- 50-bin histogram of the steady-delay score per class, empty bins included.
WITH s AS (SELECT userId, -latency_variance_score AS anomaly_score FROM ({{comment_latency_variance_score}})),
l AS (SELECT userId, anomaly_score, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.1) FROM s) AS is_anomaly FROM s),
st AS (SELECT is_anomaly, min(anomaly_score) AS lo, (max(anomaly_score) - min(anomaly_score)) / 50 AS w FROM l GROUP BY is_anomaly),
b AS (SELECT l.is_anomaly, CASE WHEN st.w = 0 THEN 1 ELSE least(CAST(floor((l.anomaly_score - st.lo) / st.w) AS INT) + 1, 50) END AS bin
      FROM l JOIN st ON l.is_anomaly = st.is_anomaly),
g AS (SELECT st.is_anomaly, st.lo, st.w, CAST(k AS INT) AS bin FROM st, range(1, 51) r(k))
SELECT g.is_anomaly, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       (SELECT count(*) FROM b WHERE b.is_anomaly = g.is_anomaly AND b.bin = g.bin) AS users
FROM g
