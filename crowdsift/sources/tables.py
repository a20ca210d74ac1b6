"""The five keyed tables: declared schemas, readers and current-state views.

The comment table is a log of loads: a comment may be loaded several times,
each load with a later ``updatedAt``. Features read the *first write* of each
comment (the row with the smallest ``updatedAt``), which is what a
first-write-wins loader leaves in its target table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Declared schemas of the keyed tables, in stored column order.
SCHEMAS: dict[str, str] = {
    "load_versions": "versionName STRING, createdAt TIMESTAMP, versionDescription STRING",
    "channels": "channelId STRING, channelName STRING",
    "accounts": (
        "userId STRING, username STRING, createDate TIMESTAMP, subCount INT, "
        "videoCount INT, versionName STRING, updatedAt TIMESTAMP"
    ),
    "videos": (
        "videoId STRING, title STRING, publishDate TIMESTAMP, channelId STRING, "
        "versionName STRING, updatedAt TIMESTAMP"
    ),
    "comments": (
        "commentId STRING, commenterId STRING, videoId STRING, isReply BOOLEAN, "
        "threadId STRING, publishDate TIMESTAMP, editDate TIMESTAMP, likeCount INT, "
        "commentText STRING, versionName STRING, updatedAt TIMESTAMP"
    ),
}

# Primary key of each keyed table.
PRIMARY_KEYS: dict[str, str] = {
    "load_versions": "versionName",
    "channels": "channelId",
    "accounts": "userId",
    "videos": "videoId",
    "comments": "commentId",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Only the five keyed tables and the five page tables have declared schemas;
    any other name is rejected, as the tables are a fixed catalogue.
    """
    from crowdsift.sources.pages import PAGE_SCHEMA, PAGE_TABLES

    if name in SCHEMAS:
        schema = SCHEMAS[name]
    elif name in PAGE_TABLES:
        schema = PAGE_SCHEMA
    else:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def files_version(spark: SparkSession, base_dir: str, names: Iterable[str]) -> str:
    """A text that changes whenever a file of these tables is added, removed or replaced.

    Path, size and time of each file come from the scan's metadata, so no column is read and no list of
    files reaches the driver.
    """
    total = []
    for name in names:
        files = read_table(spark, base_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        ).distinct()
        code = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
        total.append(tuple(files.agg(F.count("*"), F.sum(code)).first()))
    return str(total)


def peek(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One arbitrary row of a keyed table (a quick look at its contents)."""
    return read_table(spark, base_dir, name).limit(1)


def _latest_first(order: Column, key: str, df: DataFrame) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_write(df: DataFrame, key: str = "commentId", ts: str = "updatedAt") -> DataFrame:
    """One row per key: the row with the smallest load time.

    Rows of one key with the same load time are exact copies, so the choice
    among them does not matter. ``row_number() = 1`` lets Spark apply a
    partial group limit before the shuffle.
    """
    return _latest_first(F.col(ts).asc(), key, df)


def last_write(df: DataFrame, key: str = "commentId", ts: str = "updatedAt") -> DataFrame:
    """One row per key: the row with the largest load time (last write wins)."""
    return _latest_first(F.col(ts).desc(), key, df)


def current_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """First write of every comment, with ``userId`` naming its commenter."""
    comments = first_write(read_table(spark, base_dir, "comments"))
    return comments.withColumn("userId", F.col("commenterId"))


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register each keyed table as a temporary view named after the table."""
    for name in SCHEMAS:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return list(SCHEMAS)


def sql_query(spark: SparkSession, base_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run ad-hoc SQL over the keyed tables, with ``:name`` parameters bound from ``args``.

    The tables are visible under their own names. Parameters are bound by
    Spark, never pasted into the text, so values need no quoting. The result
    is a lazy DataFrame; iterate it with ``toLocalIterator()`` to stream rows
    to the caller without holding them all.
    """
    register_views(spark, base_dir)
    return spark.sql(query, args=args or {})
