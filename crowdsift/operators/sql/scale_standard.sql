-- Channel diversity columns standardised by mean and population deviation.
WITH d AS ({{channel_diversity}}),
s AS (SELECT avg(unique_channel_count) AS m1, coalesce(nullif(stddev_pop(unique_channel_count), 0), 1) AS s1,
             avg(comment_count) AS m2, coalesce(nullif(stddev_pop(comment_count), 0), 1) AS s2 FROM d)
SELECT userId, (unique_channel_count - m1) / s1 AS unique_channel_count, (comment_count - m2) / s2 AS comment_count
FROM d, s
