-- Five users (10+ comments) whose circular mean hour is farthest from the population's.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
h AS (SELECT userId, CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) AS hr FROM c),
p AS (SELECT CASE WHEN sqrt(avg(sin(2 * pi() * hr / 24)) ^ 2 + avg(cos(2 * pi() * hr / 24)) ^ 2) < 1e-9 THEN NULL
                  ELSE ((round(atan2(avg(sin(2 * pi() * hr / 24)), avg(cos(2 * pi() * hr / 24))) * 24 / (2 * pi()), 10) % 24) + 24) % 24 END AS pm
      FROM h),
u AS (SELECT userId, count(*) AS n, avg(sin(2 * pi() * hr / 24)) AS s, avg(cos(2 * pi() * hr / 24)) AS co
      FROM h GROUP BY userId HAVING count(*) >= 10),
m AS (SELECT userId, n, sqrt(s * s + co * co) AS r,
             CASE WHEN sqrt(s * s + co * co) < 1e-9 THEN NULL
                  ELSE ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 END AS mh FROM u)
SELECT userId, n AS comment_count, mh AS circular_mean_hour, r AS resultant_length,
       1 - r AS circular_variance,
       least((((mh - pm) % 24) + 24) % 24, (((pm - mh) % 24) + 24) % 24) AS distance
FROM m, p WHERE mh IS NOT NULL AND pm IS NOT NULL
ORDER BY distance DESC, userId LIMIT 5
