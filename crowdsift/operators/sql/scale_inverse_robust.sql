-- Robust-scaled reciprocal of mean latency.
WITH d AS (SELECT userId, 1.0 / (mean_latency_minutes + 1e-6) AS y FROM ({{comment_latency}})),
s AS (SELECT quantile_cont(y, 0.5) AS med,
             coalesce(nullif(quantile_cont(y, 0.75) - quantile_cont(y, 0.25), 0), 1) AS iqr FROM d)
SELECT userId, (y - med) / iqr AS inverse_latency FROM d, s
