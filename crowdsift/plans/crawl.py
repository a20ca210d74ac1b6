"""Batch load of saved crawl pages into the keyed tables.

The crawl rules: each channel's uploads playlist is read up to its first 3
pages, a video counts only if the video pages describe it, each video's
threads are read up to their first 8 pages, and a comment is kept only if its
author's account is described. The result is four keyed tables (channels,
videos, accounts, comments) plus one ``load_versions`` row naming the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.operators import ingest as ig
from crowdsift.plans import keyed_store as ks
from crowdsift.sources.pages import KINDS, table_of
from crowdsift.sources.tables import read_table

COMMENT_COLUMNS = [
    "commentId",
    "commenterId",
    "videoId",
    "isReply",
    "threadId",
    "publishDate",
    "editDate",
    "likeCount",
    "commentText",
]


def read_pages(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five page tables by kind, read with the declared page schema."""
    return {kind: read_table(spark, base_dir, table_of(kind)) for kind in KINDS}


@dataclass
class CrawlBatch:
    """The rows one crawl produces, before stamping and validation."""

    channels: DataFrame
    videos: DataFrame
    accounts: DataFrame
    comments: DataFrame
    arrival: dict[str, list[str]] = field(default_factory=dict)


def crawl_batch(
    pages: Mapping[str, DataFrame],
    upload_cap: int = ig.UPLOAD_PAGE_CAP,
    thread_cap: int = ig.THREAD_PAGE_CAP,
) -> CrawlBatch:
    """Apply the crawl rules to saved pages."""
    uploads = ig.channel_uploads(pages["channel"], pages["upload"], cap=upload_cap)
    videos = ig.video_enrich(uploads, pages["video"])
    flat = ig.thread_flatten(pages["thread"], video_ids=videos.select("videoId"), cap=thread_cap)
    accounts = ig.account_items(pages["account"])
    joined = flat.join(accounts, flat["authorId"] == accounts["accountId"], "inner")
    comments = joined.select(
        F.col("commentId"),
        F.col("authorId").alias("commenterId"),
        F.col("videoId"),
        F.col("threadId").isNotNull().alias("isReply"),
        F.col("threadId"),
        F.col("published_at").alias("publishDate"),
        F.col("updated_at").alias("editDate"),
        F.col("like_count").alias("likeCount"),
        F.col("text").alias("commentText"),
    )
    commenters = comments.select(F.col("commenterId").alias("accountId")).distinct()
    account_rows = accounts.join(commenters, "accountId", "left_semi").select(
        F.col("accountId").alias("userId"),
        F.col("username"),
        F.col("author_created_at").alias("createDate"),
        F.col("author_sub_count").alias("subCount"),
        F.col("author_video_count").alias("videoCount"),
    )
    channels = videos.select("channelId", "channelName").dropDuplicates(["channelId"])
    video_rows = videos.select("videoId", "title", "publishDate", "channelId")
    return CrawlBatch(channels, video_rows, account_rows, comments)


def crawl_comments(pages: Mapping[str, DataFrame]) -> DataFrame:
    """The comment rows one batch load of the pages produces."""
    return crawl_batch(pages).comments.select(*COMMENT_COLUMNS)


# References that a load has to satisfy: (column, parent table, its key).
PARENTS = {
    "videos": [("channelId", "channels", "channelId")],
    "comments": [("commenterId", "accounts", "userId"), ("videoId", "videos", "videoId")],
}


def split_orphans(spark: SparkSession, df: DataFrame, table: str, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose parents are stored, other rows with a ``failed`` column naming the references)."""
    lost = []
    for column, parent, key in PARENTS.get(table, []):
        stored = ks.read_or_empty(spark, target_dir, parent).select(F.col(key).alias(column)).distinct()
        df = df.join(stored.withColumn(f"_{column}", F.lit(True)), column, "left")
        lost.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
    tagged = df.withColumn("failed", F.array_compact(F.array(*lost)).cast("array<string>"))
    tagged = tagged.drop(*[f"_{column}" for column, _, _ in PARENTS.get(table, [])])
    return tagged.where(F.size("failed") == 0).drop("failed"), tagged.where(F.size("failed") > 0)


@dataclass
class LoadReport:
    version: str
    appended: dict[str, int]
    rejected: dict[str, int]


def load_crawl(
    spark: SparkSession,
    pages: Mapping[str, DataFrame],
    target_dir: str,
    quarantine_dir: str,
    name: str = "crawl",
    description: str | None = None,
    at: dt.datetime | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load one crawl into the keyed tables under ``target_dir``.

    Rows are stamped with a new version, validated (failures are written to
    ``quarantine_dir/<table>`` with the columns they break, or with ``strict``
    the load stops at the first bad row) and appended first-write-wins, parents
    first. Rows whose parent was rejected are quarantined too. Running the same
    load again appends nothing.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = ks.version_name(name, at)
    batch = crawl_batch(pages)
    staged = {
        "channels": batch.channels,
        "accounts": ks.stamp(batch.accounts, version, at),
        "videos": ks.stamp(batch.videos, version, at),
        "comments": ks.stamp(batch.comments, version, at),
    }
    appended: dict[str, int] = {}
    rejected: dict[str, int] = {}
    ks.append_new_keys(spark, target_dir, "load_versions", ks.version_row(spark, version, at, description))
    for table in ("channels", "accounts", "videos", "comments"):
        df = staged[table]
        if strict:
            ig.check_strict(df, table)
        valid, bad = ig.split_valid(df, table)
        valid, orphans = split_orphans(spark, valid, table, target_dir)
        bad = bad.unionByName(orphans).persist()
        rejected[table] = bad.count()
        if rejected[table]:
            bad.write.mode("append").parquet(f"{quarantine_dir}/{table}")
        bad.unpersist()
        appended[table] = ks.append_new_keys(spark, target_dir, table, valid)
    return LoadReport(version, appended, rejected)
