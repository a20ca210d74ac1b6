-- Circular hour statistics over all comments.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
s AS (SELECT avg(sin(2 * pi() * CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) / 24)) AS s, avg(cos(2 * pi() * CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) / 24)) AS co, count(*) AS n FROM c)
SELECT CASE WHEN sqrt(s * s + co * co) < 1e-9 THEN NULL
            ELSE ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 END AS circular_mean_hour,
       sqrt(s * s + co * co) AS resultant_length, 1 - sqrt(s * s + co * co) AS circular_variance,
       n AS comment_count
FROM s
