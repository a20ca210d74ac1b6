"""Per-account behaviour features.

Every function takes the *current* comments (one row per ``commentId``, with a
``userId`` column naming the commenter; see ``sources.tables.current_comments``)
and, where needed, the videos table, and returns one row per ``userId``.

Thresholds named ``min_comments`` default to 2; ``None`` or 0 also mean 2, so
a feature never describes a single comment's spread. All aggregations are
hash aggregations with a map-side partial step, so a very active account does
not concentrate raw rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.functions.circular import circular_mean_hour, hour_distance, resultant_length
from crowdsift.functions.timeparts import elapsed, hour_angle, utc_hour

DEFAULT_MIN_COMMENTS = 2

# Latency statistics that can be requested, in output order; "counts" adds
# valid_comment_count and filtered_comment_count after them.
LATENCY_STATS = ("mean", "std", "median", "min", "max")
DEFAULT_LATENCY_STATS = ("mean", "std", "counts")


def resolve_min_comments(min_comments: int | None) -> int:
    return DEFAULT_MIN_COMMENTS if not min_comments else int(min_comments)


def with_latency(comments: DataFrame, videos: DataFrame, unit: str = "minutes") -> DataFrame:
    """Comments joined to their video, with ``latency`` = comment time minus video time.

    Comments whose video is unknown are left out (inner join). The join is
    left to the optimizer: adaptive execution broadcasts the video side when
    it is small and splits the hot video's partition when it is not.
    """
    v = videos.select(
        F.col("videoId"), F.col("publishDate").alias("_videoPublish"), F.col("channelId")
    )
    return comments.join(v, "videoId", "inner").withColumn(
        "latency", elapsed(F.col("publishDate"), F.col("_videoPublish"), unit)
    )


# ---------------------------------------------------------------------------
# Counting features


def comment_count(comments: DataFrame, min_comments: int | None = None) -> DataFrame:
    """``comment_count`` per user, replies included; optionally only users with
    at least ``min_comments`` comments."""
    out = comments.groupBy("userId").agg(F.count(F.lit(1)).alias("comment_count"))
    if min_comments:
        out = out.where(F.col("comment_count") >= int(min_comments))
    return out


def comment_count_top_n(comments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` users with the most comments; ties go to the smaller userId."""
    counts = comment_count(comments)
    return counts.orderBy(F.col("comment_count").desc(), F.col("userId").asc()).limit(int(n))


def reply_ratio(comments: DataFrame, min_comments: int | None = None) -> DataFrame:
    """Replies (``threadId`` set), top-level comments and their ratio.

    The ratio is replies per top-level comment, not a share: it is NULL with no
    top-level comment and can exceed 1.
    """
    is_reply = F.col("threadId").isNotNull()
    out = comments.groupBy("userId").agg(
        F.count_if(is_reply).alias("reply_count"),
        F.count_if(~is_reply).alias("toplevel_count"),
    )
    if min_comments:
        out = out.where(F.col("reply_count") + F.col("toplevel_count") >= int(min_comments))
    return out.withColumn(
        "reply_ratio",
        F.try_divide(F.col("reply_count").cast("double"), F.col("toplevel_count").cast("double")),
    )


def creation_dates(comments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Creation time of every account that has commented, one row per account."""
    commenters = comments.select(F.col("commenterId").alias("userId"))
    return accounts.join(commenters, "userId", "left_semi").select(
        "userId", F.col("createDate").alias("account_creation_date")
    )


# ---------------------------------------------------------------------------
# Timing features


def comment_latency(
    comments: DataFrame,
    videos: DataFrame,
    min_comments: int | None = 2,
    stats: Iterable[str] | None = None,
) -> DataFrame:
    """Statistics of a user's delay after publication, in minutes.

    Valid latencies are those >= 0; the threshold applies to their count.
    ``filtered_comment_count`` counts the user's negative latencies (comments
    dated before their video), which the valid statistics leave out.
    Requested ``stats`` may include mean, std, median, min, max and counts;
    unknown names are ignored.
    """
    wanted = set(DEFAULT_LATENCY_STATS if stats is None else stats)
    lat = F.col("latency")
    valid = F.when(lat >= 0, lat)
    exprs = {
        "mean": F.avg(valid).alias("mean_latency_minutes"),
        "std": F.stddev_samp(valid).alias("std_latency_minutes"),
        "median": F.percentile(valid, 0.5).alias("median_latency_minutes"),
        "min": F.min(valid).alias("min_latency_minutes"),
        "max": F.max(valid).alias("max_latency_minutes"),
    }
    aggs = [exprs[s] for s in LATENCY_STATS if s in wanted]
    aggs += [
        F.count_if(lat >= 0).alias("valid_comment_count"),
        F.count_if(lat < 0).alias("filtered_comment_count"),
    ]
    out = (
        with_latency(comments, videos)
        .groupBy("userId")
        .agg(*aggs)
        .where(F.col("valid_comment_count") >= resolve_min_comments(min_comments))
    )
    if "counts" not in wanted:
        out = out.drop("valid_comment_count", "filtered_comment_count")
    return out


def latency_variance_score_expr(
    n: Column, std: Column, eps: float = 0.1, c1: float = 1.0, c2: float = 1.0, base: float = math.e
) -> Column:
    """C1 * log_base(C2 * n) / (std + eps): high for many comments at a steady delay."""
    log = F.log(F.lit(c2) * n.cast("double")) if base == math.e else F.log(float(base), F.lit(c2) * n)
    return F.lit(c1) * log / (std + F.lit(eps))


def comment_latency_variance_score(
    comments: DataFrame,
    videos: DataFrame,
    min_comments: int | None = 2,
    eps: float = 0.1,
    c1: float = 1.0,
    c2: float = 1.0,
    base: float = math.e,
) -> DataFrame:
    """``latency_variance_score`` over each user's latencies >= 0."""
    lat = F.col("latency")
    per_user = (
        with_latency(comments, videos)
        .where(lat >= 0)
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(lat).alias("_std"))
        .where(F.col("_n") >= resolve_min_comments(min_comments))
    )
    return per_user.select(
        "userId",
        latency_variance_score_expr(F.col("_n"), F.col("_std"), eps, c1, c2, base).alias(
            "latency_variance_score"
        ),
    )


def channel_diversity(comments: DataFrame, videos: DataFrame, min_comments: int | None = 2) -> DataFrame:
    """Distinct channels a user commented on, among comments on known videos."""
    return (
        with_latency(comments, videos)
        .groupBy("userId")
        .agg(
            F.count_distinct("channelId").alias("unique_channel_count"),
            F.count(F.lit(1)).alias("comment_count"),
        )
        .where(F.col("comment_count") >= resolve_min_comments(min_comments))
    )


# ---------------------------------------------------------------------------
# Text features


def text_length_stats(comments: DataFrame, min_comments: int | None = 2) -> DataFrame:
    """Mean and sample spread of comment length in code points (text as stored)."""
    length = F.length("commentText")
    return (
        comments.groupBy("userId")
        .agg(
            F.avg(length).alias("mean_text_length"),
            F.stddev_samp(length).alias("std_text_length"),
            F.count(F.lit(1)).alias("comment_count"),
        )
        .where(F.col("comment_count") >= resolve_min_comments(min_comments))
    )


def text_copies(comments: DataFrame) -> DataFrame:
    """Number of comments ``k`` per (userId, exact text)."""
    return comments.groupBy("userId", "commentText").agg(F.count(F.lit(1)).alias("copies"))


def text_repetition_stats(comments: DataFrame, min_comments: int | None = 2) -> DataFrame:
    """How often a user posts the very same text again.

    With k the copies of each distinct text: the largest k, the mean and sum of
    k over repeated texts, the share of distinct texts among all comments, and
    the comment count (the sum of k).
    """
    k = F.col("copies")
    return (
        text_copies(comments)
        .groupBy("userId")
        .agg(
            F.max(k).alias("max_duplicate_count"),
            F.avg(F.when(k > 1, k)).alias("avg_duplicate_count"),
            F.coalesce(F.sum(F.when(k > 1, k)), F.lit(0)).cast("bigint").alias("total_duplicates"),
            F.count(F.lit(1)).alias("_texts"),
            F.sum(k).cast("bigint").alias("comment_count"),
        )
        .where(F.col("comment_count") >= resolve_min_comments(min_comments))
        .select(
            "userId",
            "max_duplicate_count",
            "avg_duplicate_count",
            "total_duplicates",
            (F.col("_texts") / F.col("comment_count")).alias("unique_comment_ratio"),
            "comment_count",
        )
    )


# ---------------------------------------------------------------------------
# Hour-of-day features


def hour_counts(comments: DataFrame) -> DataFrame:
    """Comments per (userId, UTC hour of day): at most 24 rows per user."""
    return comments.groupBy("userId", utc_hour(F.col("publishDate")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def comment_hour_stats(comments: DataFrame, min_comments: int | None = 2) -> DataFrame:
    """Circular mean hour of a user's comments and how far the comments stray from it.

    Comments are first reduced to counts per (user, hour), so each user is
    described by at most 24 rows and the per-user passes never hold raw rows.
    Deviance statistics are weighted by those counts, which gives the same mean
    and sample deviation as over the individual comments.
    """
    w = Window.partitionBy("userId")
    n = F.col("n").cast("double")
    a = hour_angle(F.col("hour"))
    hourly = (
        hour_counts(comments)
        .withColumn("_total", F.sum("n").over(w))
        .where(F.col("_total") >= resolve_min_comments(min_comments))
        .withColumn("_s", F.sum(n * F.sin(a)).over(w) / F.col("_total"))
        .withColumn("_c", F.sum(n * F.cos(a)).over(w) / F.col("_total"))
        .withColumn("_m", circular_mean_hour(F.col("_s"), F.col("_c")))
        .withColumn("_dev", hour_distance(F.col("hour").cast("double"), F.col("_m")))
        .withColumn("_mdev", F.sum(n * F.col("_dev")).over(w) / F.col("_total"))
    )
    sq = n * (F.col("_dev") - F.col("_mdev")) * (F.col("_dev") - F.col("_mdev"))
    return hourly.groupBy("userId").agg(
        F.first("_m").alias("circular_mean_hour"),
        F.first("_mdev").alias("mean_hour_deviance"),
        F.sqrt(F.try_divide(F.sum(sq), F.first("_total") - F.lit(1))).alias("std_hour_deviance"),
        F.first("_total").cast("bigint").alias("comment_count"),
    )


def circular_summary(hourly: DataFrame, group_cols: list[str]) -> DataFrame:
    """Circular mean hour, resultant length and variance from hour counts."""
    n = F.col("n").cast("double")
    a = hour_angle(F.col("hour"))
    agg = hourly.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("comment_count"),
        (F.sum(n * F.sin(a)) / F.sum(n)).alias("_s"),
        (F.sum(n * F.cos(a)) / F.sum(n)).alias("_c"),
    )
    r = resultant_length(F.col("_s"), F.col("_c"))
    return agg.select(
        *group_cols,
        "comment_count",
        circular_mean_hour(F.col("_s"), F.col("_c")).alias("circular_mean_hour"),
        r.alias("resultant_length"),
        (F.lit(1.0) - r).alias("circular_variance"),
    )
