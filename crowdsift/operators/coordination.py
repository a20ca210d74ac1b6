"""Signs of automated or coordinated commenting that span several comments: copied texts, bursts at steady
delays, and unbroken sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000  # microseconds


def text_posters(comments: DataFrame) -> DataFrame:
    """Which accounts posted each text: ``commentText``, ``userId``, how often, first and last."""
    return comments.groupBy("commentText", "userId").agg(
        F.count("*").alias("comment_count"), F.min("publishDate").alias("first_posted"), F.max("publishDate").alias("last_posted")
    )


def copied_text_campaigns(comments: DataFrame, videos: DataFrame, posters: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Texts that at least ``min_accounts`` accounts posted word for word, with their reach and time span.

    ``posters`` is the result of ``text_posters``. Only comments with such a text meet the videos, and all
    counts are partially aggregated, so a text that a third of all comments hold doesn't land in one task.
    """
    copied = posters.groupBy("commentText").agg(
        F.count("*").alias("account_count"), F.sum("comment_count").alias("comment_count"),
        F.min("first_posted").alias("first_posted"), F.max("last_posted").alias("last_posted"),
    ).where(F.col("account_count") >= min_accounts)
    places = comments.join(copied, "commentText", "left_semi").select("commentText", "videoId").distinct()
    reach = places.join(videos.select("videoId", "channelId"), "videoId", "left").groupBy("commentText").agg(
        F.count("videoId").alias("video_count"), F.count_distinct("channelId").alias("channel_count")
    )
    return copied.join(reach, "commentText").select(
        "commentText", "account_count", "comment_count", "video_count", "channel_count", "first_posted", "last_posted"
    )


def steady_delay_bursts(
    comments: DataFrame, videos: DataFrame, window_minutes: int = 5, min_videos: int = 3, min_accounts: int = 2
) -> DataFrame:
    """Per video and window of delay after publication, the accounts that comment in that same window on at
    least ``min_videos`` videos, where there are ``min_accounts`` or more.

    Windows are [0, w), [w, 2w), ... minutes of delay, so only times relative to the video count. Comments
    before publication or on unknown videos are left out.
    """
    published = videos.select("videoId", F.unix_micros("publishDate").alias("_published"))
    delay = F.unix_micros("publishDate") - F.col("_published")
    start = F.floor(delay / (window_minutes * MINUTE)) * window_minutes
    places = comments.join(published, "videoId").where(delay >= 0).select(
        "userId", "videoId", start.cast("long").alias("window_start_minutes")
    ).distinct()
    steady = places.groupBy("userId", "window_start_minutes").count().where(F.col("count") >= min_videos).drop("count")
    groups = places.join(steady, ["userId", "window_start_minutes"]).groupBy("videoId", "window_start_minutes")
    found = groups.agg(F.array_sort(F.collect_set("userId")).alias("userIds"), F.count("*").alias("account_count"))
    return found.where(F.col("account_count") >= min_accounts)


def comment_sessions(comments: DataFrame, pause_minutes: float = 30) -> DataFrame:
    """Each account's unbroken runs of commenting: a session ends where the next comment comes more than
    ``pause_minutes`` later."""
    by_time = Window.partitionBy("userId").orderBy("_at")
    gap = F.col("_at") - F.lag("_at").over(by_time)
    timed = comments.withColumn("_at", F.unix_micros("publishDate")).withColumn("_gap", gap)
    begins = F.coalesce(F.col("_gap") > pause_minutes * MINUTE, F.lit(True))
    # Comments of the same time are peers of the running sum, so all of them are in one session.
    sessions = timed.withColumns({"_begins": begins, "_session": F.sum(begins.cast("int")).over(by_time)})
    return sessions.groupBy("userId", "_session").agg(
        F.min("publishDate").alias("session_start"), F.max("publishDate").alias("session_end"),
        F.count("*").alias("comment_count"), F.count_distinct("videoId").alias("video_count"),
        F.count_distinct("commentText").alias("text_count"),
        (F.min(F.when(~F.col("_begins"), F.col("_gap"))) / 1e6).alias("shortest_gap_seconds"),
    ).drop("_session")
