"""Exploration reports over current comments.

Reports that pick "the top n" users sort with ``orderBy(...).limit(n)``,
which Spark runs as a per-partition top-n followed by a final merge of at most
``n`` rows per partition; nothing else is sorted globally. A selected set of
users is bounded by its ``n`` and is broadcast to the join that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.functions.circular import hour_distance
from crowdsift.functions.timeparts import MICROS_PER_DAY, elapsed, hour_angle, utc_hour
from crowdsift.operators.features import (
    circular_summary,
    comment_count,
    hour_counts,
    reply_ratio,
    text_copies,
)


def top_users(comments: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the most comments (ties to the smaller userId)."""
    return (
        comment_count(comments)
        .orderBy(F.col("comment_count").desc(), F.col("userId").asc())
        .limit(int(n))
    )


def top_commenters(comments: DataFrame, accounts: DataFrame, n: int = 10, more_than: int = 3) -> DataFrame:
    """Name, id and count of the busiest known accounts with more than ``more_than`` comments."""
    counts = comment_count(comments).where(F.col("comment_count") > int(more_than))
    named = counts.join(accounts.select("userId", "username"), "userId", "inner")
    return (
        named.orderBy(F.col("comment_count").desc(), F.col("userId").asc())
        .limit(int(n))
        .select("userId", "username", "comment_count")
    )


def user_timeline(comments: DataFrame, n: int = 50, width_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Comments per fixed-width time bin (aligned to the epoch) for the ``n`` busiest users."""
    chosen = F.broadcast(top_users(comments, n).select("userId"))
    start = F.floor(F.unix_micros("publishDate") / F.lit(width_micros)) * F.lit(width_micros)
    return (
        comments.join(chosen, "userId", "left_semi")
        .groupBy("userId", F.timestamp_micros(start.cast("bigint")).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )


def hour_histogram(comments: DataFrame, cohort_size: int = 200, cohorts: int = 3) -> DataFrame:
    """Comments per UTC hour for users ranked 1..cohort_size*cohorts by activity.

    Ranks 1..cohort_size form cohort 1, the next cohort_size cohort 2, and so
    on. Ranking touches only the selected ``cohort_size * cohorts`` rows.
    """
    from pyspark.sql import Window

    chosen = top_users(comments, cohort_size * cohorts)
    rank = F.row_number().over(Window.orderBy(F.col("comment_count").desc(), F.col("userId").asc()))
    ranked = chosen.select(
        "userId", ((rank - 1) / F.lit(cohort_size)).cast("int").alias("_r0")
    ).select("userId", (F.col("_r0") + 1).alias("cohort"))
    return (
        hour_counts(comments)
        .join(F.broadcast(ranked), "userId", "inner")
        .select(
            F.col("cohort").cast("int"),
            "userId",
            F.col("hour").cast("int"),
            F.col("n").alias("comment_count"),
        )
    )


def population_hour_stats(comments: DataFrame) -> DataFrame:
    """Circular mean hour, resultant length and circular variance of all comments."""
    hourly = comments.groupBy(utc_hour(F.col("publishDate")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return circular_summary(hourly, []).select(
        "circular_mean_hour", "resultant_length", "circular_variance", "comment_count"
    )


def user_hour_deviance(comments: DataFrame, min_comments: int = 10, n: int = 5) -> DataFrame:
    """Users whose circular mean hour lies farthest from the population's.

    The population mean is one number from a global aggregate over 24 hour
    counts; it is fetched to the driver and applied as a literal.
    """
    pop = population_hour_stats(comments).select("circular_mean_hour").first()
    p = pop[0] if pop is not None else None
    per_user = circular_summary(hour_counts(comments), ["userId"]).where(
        F.col("comment_count") >= int(min_comments)
    )
    distance = hour_distance(F.col("circular_mean_hour"), F.lit(p).cast("double"))
    return (
        per_user.withColumn("distance", distance)
        .where(F.col("distance").isNotNull())
        .orderBy(F.col("distance").desc(), F.col("userId").asc())
        .limit(int(n))
        .select(
            "userId",
            "comment_count",
            "circular_mean_hour",
            "resultant_length",
            "circular_variance",
            "distance",
        )
    )


def cyclic_hour_encoding(comments: DataFrame) -> DataFrame:
    """Per comment: hour of day and its sine and cosine on the 24-hour circle."""
    hour = utc_hour(F.col("publishDate"))
    radians = hour_angle(hour)
    return comments.select(
        "commentId",
        hour.alias("hour"),
        radians.alias("radians"),
        F.sin(radians).alias("sin_hour"),
        F.cos(radians).alias("cos_hour"),
    )


def _signed_latency_stats(comments: DataFrame, videos: DataFrame, unit: str) -> DataFrame:
    v = videos.select("videoId", F.col("publishDate").alias("_vp"))
    lat = elapsed(F.col("publishDate"), F.col("_vp"), unit)
    return (
        comments.join(v, "videoId", "inner")
        .withColumn("_lat", lat)
        .groupBy("userId")
        .agg(
            F.avg("_lat").alias("_mean"),
            F.stddev_samp("_lat").alias("_std"),
            F.count(F.lit(1)).alias("comment_count"),
        )
    )


def fastest_commenters(comments: DataFrame, videos: DataFrame, unit: str = "minutes", n: int = 20) -> DataFrame:
    """Users with the smallest positive mean delay, early comments included.

    In minutes users need more than one comment; in seconds more than two.
    """
    if unit not in ("minutes", "seconds"):
        raise ValueError("unit must be 'minutes' or 'seconds'")
    more_than = 1 if unit == "minutes" else 2
    stats = _signed_latency_stats(comments, videos, unit)
    return (
        stats.where((F.col("comment_count") > more_than) & (F.col("_mean") > 0))
        .orderBy(F.col("_mean").asc(), F.col("userId").asc())
        .limit(int(n))
        .select(
            "userId",
            F.col("_mean").alias("mean_latency"),
            F.col("_std").alias("std_latency"),
            "comment_count",
        )
    )


def steadiest_commenters(comments: DataFrame, videos: DataFrame, n: int = 20) -> DataFrame:
    """Users whose delay in seconds varies least (more than two comments, positive mean)."""
    stats = _signed_latency_stats(comments, videos, "seconds")
    return (
        stats.where((F.col("comment_count") > 2) & (F.col("_mean") > 0))
        .orderBy(F.col("_std").asc_nulls_last(), F.col("userId").asc())
        .limit(int(n))
        .select(
            "userId",
            F.col("_mean").alias("mean_latency_seconds"),
            F.col("_std").alias("std_latency_seconds"),
            "comment_count",
        )
    )


def newest_accounts(comments: DataFrame, accounts: DataFrame, n: int = 20) -> DataFrame:
    """The most recently created accounts that have commented, with their counts."""
    counts = comment_count(comments)
    return (
        accounts.select("userId", "createDate")
        .join(counts, "userId", "inner")
        .orderBy(F.col("createDate").desc(), F.col("userId").asc())
        .limit(int(n))
    )


def lowest_reply_ratio(comments: DataFrame, n: int = 10) -> DataFrame:
    """The lowest reply ratios, NULL ratios last."""
    return (
        reply_ratio(comments)
        .orderBy(F.col("reply_ratio").asc_nulls_last(), F.col("userId").asc())
        .limit(int(n))
    )


def duplicate_comments(comments: DataFrame) -> DataFrame:
    """Every (user, exact text) posted more than once, with its number of copies."""
    return text_copies(comments).where(F.col("copies") > 1)


def duplicate_leaders(comments: DataFrame) -> DataFrame:
    """Per user, the number of distinct texts the user repeated."""
    return (
        duplicate_comments(comments)
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("repeated_texts"))
    )


def duplicate_drilldown(comments: DataFrame) -> DataFrame:
    """The repeated texts of the user who repeats the most distinct texts."""
    dups = duplicate_comments(comments)
    leader = (
        dups.groupBy("userId")
        .agg(F.count(F.lit(1)).alias("repeated_texts"))
        .orderBy(F.col("repeated_texts").desc(), F.col("userId").asc())
        .limit(1)
        .select("userId")
    )
    return dups.join(F.broadcast(leader), "userId", "left_semi").select("userId", "commentText", "copies")
