-- ln(1 + x) of the text repetition features.
WITH t AS ({{text_repetition_stats}})
SELECT userId, ln(1 + max_duplicate_count) AS max_duplicate_count, ln(1 + avg_duplicate_count) AS avg_duplicate_count,
       ln(1 + total_duplicates) AS total_duplicates, ln(1 + unique_comment_ratio) AS unique_comment_ratio,
       ln(1 + comment_count) AS comment_count
FROM t
