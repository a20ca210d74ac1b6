-- Circular mean hour per user and the deviance of each comment's hour from it.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
h AS (SELECT userId, CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) AS hr FROM c),
u AS (SELECT userId, avg(sin(2 * pi() * hr / 24)) AS s, avg(cos(2 * pi() * hr / 24)) AS co, count(*) AS n
      FROM h GROUP BY userId HAVING count(*) >= 2),
m AS (SELECT userId, n,
             CASE WHEN sqrt(s * s + co * co) < 1e-9 THEN NULL
                  ELSE CASE WHEN ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 >= 24 - 1e-9 THEN 0.0
                            ELSE ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 END END AS mh
      FROM u)
SELECT m.userId, any_value(m.mh) AS circular_mean_hour,
       avg(least((((h.hr - m.mh) % 24) + 24) % 24, (((m.mh - h.hr) % 24) + 24) % 24)) AS mean_hour_deviance,
       stddev_samp(least((((h.hr - m.mh) % 24) + 24) % 24, (((m.mh - h.hr) % 24) + 24) % 24)) AS std_hour_deviance,
       any_value(m.n) AS comment_count
FROM m JOIN h ON m.userId = h.userId GROUP BY m.userId
