-- Channel diversity columns rescaled by their minimum and maximum.
WITH d AS ({{channel_diversity}}),
s AS (SELECT min(unique_channel_count) AS a1, coalesce(nullif(max(unique_channel_count) - min(unique_channel_count), 0), 1) AS r1,
             min(comment_count) AS a2, coalesce(nullif(max(comment_count) - min(comment_count), 0), 1) AS r2 FROM d)
SELECT userId, CAST(unique_channel_count - a1 AS DOUBLE) / r1 AS unique_channel_count,
       CAST(comment_count - a2 AS DOUBLE) / r2 AS comment_count
FROM d, s
