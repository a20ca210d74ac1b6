-- Hour of day of every comment and its position on the 24-hour circle.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1)
SELECT commentId, CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) AS hour, 2 * pi() * CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) / 24 AS radians,
       sin(2 * pi() * CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) / 24) AS sin_hour, cos(2 * pi() * CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) / 24) AS cos_hour
FROM c
