-- All per-user features with default parameters, full outer joined on userId.
WITH c AS (SELECT *, commenterId AS userId FROM comments QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY updatedAt) = 1),
f1 AS (SELECT userId, count(*) AS comment_count FROM c GROUP BY userId),
f2 AS (SELECT userId, count(*) FILTER (WHERE threadId IS NOT NULL) AS reply_count,
              count(*) FILTER (WHERE threadId IS NULL) AS toplevel_count,
              CAST(count(*) FILTER (WHERE threadId IS NOT NULL) AS DOUBLE)
                / NULLIF(count(*) FILTER (WHERE threadId IS NULL), 0) AS reply_ratio
       FROM c GROUP BY userId),
f3 AS (SELECT a.userId, a.createDate AS account_creation_date FROM accounts a
       WHERE a.userId IN (SELECT commenterId FROM comments)),
l AS (SELECT c.userId, (epoch_us(c.publishDate) - epoch_us(v.publishDate)) / 60000000.0 AS lat, v.channelId
      FROM c JOIN videos v ON c.videoId = v.videoId),
f4 AS (SELECT userId, avg(lat) FILTER (WHERE lat >= 0) AS mean_latency_minutes,
              stddev_samp(lat) FILTER (WHERE lat >= 0) AS std_latency_minutes,
              count(*) FILTER (WHERE lat >= 0) AS valid_comment_count,
              count(*) FILTER (WHERE lat < 0) AS filtered_comment_count
       FROM l GROUP BY userId HAVING count(*) FILTER (WHERE lat >= 0) >= 2),
f5 AS (SELECT userId, ln(count(*)) / (stddev_samp(lat) + 0.1) AS latency_variance_score
       FROM l WHERE lat >= 0 GROUP BY userId HAVING count(*) >= 2),
f6 AS (SELECT userId, count(DISTINCT channelId) AS unique_channel_count FROM l
       GROUP BY userId HAVING count(*) >= 2),
f7 AS (SELECT userId, avg(length(commentText)) AS mean_text_length,
              stddev_samp(length(commentText)) AS std_text_length
       FROM c GROUP BY userId HAVING count(*) >= 2),
k AS (SELECT userId, commentText, count(*) AS copies FROM c GROUP BY userId, commentText),
f8 AS (SELECT userId, max(copies) AS max_duplicate_count,
              avg(copies) FILTER (WHERE copies > 1) AS avg_duplicate_count,
              CAST(coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS BIGINT) AS total_duplicates,
              count(*) / sum(copies) AS unique_comment_ratio
       FROM k GROUP BY userId HAVING sum(copies) >= 2),
h AS (SELECT userId, CAST(extract(hour FROM publishDate AT TIME ZONE 'UTC') AS INT) AS hr FROM c),
hu AS (SELECT userId, avg(sin(2 * pi() * hr / 24)) AS s, avg(cos(2 * pi() * hr / 24)) AS co
       FROM h GROUP BY userId HAVING count(*) >= 2),
hm AS (SELECT userId,
              CASE WHEN sqrt(s * s + co * co) < 1e-9 THEN NULL
                   ELSE CASE WHEN ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 >= 24 - 1e-9 THEN 0.0
                             ELSE ((round(atan2(s, co) * 24 / (2 * pi()), 10) % 24) + 24) % 24 END END AS mh
       FROM hu),
f9 AS (SELECT hm.userId, any_value(hm.mh) AS circular_mean_hour,
              avg(least((((h.hr - hm.mh) % 24) + 24) % 24, (((hm.mh - h.hr) % 24) + 24) % 24)) AS mean_hour_deviance,
              stddev_samp(least((((h.hr - hm.mh) % 24) + 24) % 24, (((hm.mh - h.hr) % 24) + 24) % 24)) AS std_hour_deviance
       FROM hm JOIN h ON hm.userId = h.userId GROUP BY hm.userId),
ids AS (SELECT userId FROM f1 UNION SELECT userId FROM f2 UNION SELECT userId FROM f3 UNION
        SELECT userId FROM f4 UNION SELECT userId FROM f5 UNION SELECT userId FROM f6 UNION
        SELECT userId FROM f7 UNION SELECT userId FROM f8 UNION SELECT userId FROM f9)
SELECT ids.userId, f1.comment_count, f2.reply_count, f2.toplevel_count, f2.reply_ratio,
       f3.account_creation_date, f4.mean_latency_minutes, f4.std_latency_minutes,
       f4.valid_comment_count, f4.filtered_comment_count, f5.latency_variance_score,
       f6.unique_channel_count, f7.mean_text_length, f7.std_text_length,
       f8.max_duplicate_count, f8.avg_duplicate_count, f8.total_duplicates, f8.unique_comment_ratio,
       f9.circular_mean_hour, f9.mean_hour_deviance, f9.std_hour_deviance
FROM ids
LEFT JOIN f1 ON f1.userId = ids.userId LEFT JOIN f2 ON f2.userId = ids.userId
LEFT JOIN f3 ON f3.userId = ids.userId LEFT JOIN f4 ON f4.userId = ids.userId
LEFT JOIN f5 ON f5.userId = ids.userId LEFT JOIN f6 ON f6.userId = ids.userId
LEFT JOIN f7 ON f7.userId = ids.userId LEFT JOIN f8 ON f8.userId = ids.userId
LEFT JOIN f9 ON f9.userId = ids.userId
