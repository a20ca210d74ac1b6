"""Saved response pages of the platform's read interface.

Each page table holds one row per fetched page: ``batch_id``, ``request_key``
(channel handle, playlist id, video id or comma-joined ids), ``page_no``,
``fetched_at``, ``status_code`` and the JSON ``body``
(``{"items": [...], "nextPageToken": "..."}``).

Only *counted* pages contribute data: for each (request_key, page_no), the
latest-fetched page with status 200 whose body parses. Bodies are parsed once
with a declared schema; a body that does not fit it lands in a corrupt-record
column instead of failing the job, so a single truncated page cannot stop a
load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_TABLES = ("channel_pages", "upload_pages", "video_pages", "thread_pages", "account_pages")

KINDS = ("channel", "upload", "video", "thread", "account")

PAGE_SCHEMA = (
    "batch_id BIGINT, request_key STRING, page_no INT, fetched_at TIMESTAMP, "
    "status_code INT, body STRING"
)

# Leaves are read as strings so that one oddly typed value cannot void a page;
# numbers are converted after parsing. authorChannelId is an object or a bare
# string; as a string field it keeps the object's JSON text.
COMMENT_ITEM = (
    "struct<id: string, snippet: struct<authorDisplayName: string, channelId: string, "
    "videoId: string, textOriginal: string, likeCount: string, publishedAt: string, "
    "updatedAt: string, parentId: string, authorChannelId: string>>"
)

ITEM_SCHEMAS = {
    "channel": "struct<id: string, contentDetails: struct<relatedPlaylists: struct<uploads: string>>>",
    "upload": (
        "struct<contentDetails: struct<videoId: string, videoPublishedAt: string>, "
        "snippet: struct<title: string>>"
    ),
    "video": (
        "struct<id: string, snippet: struct<title: string, publishedAt: string, "
        "channelId: string, channelTitle: string>>"
    ),
    "thread": (
        f"struct<id: string, snippet: struct<videoId: string, totalReplyCount: string, "
        f"topLevelComment: {COMMENT_ITEM}>, replies: struct<comments: array<{COMMENT_ITEM}>>>"
    ),
    "account": (
        "struct<id: string, snippet: struct<title: string, publishedAt: string>, "
        "statistics: struct<subscriberCount: string, videoCount: string, "
        "hiddenSubscriberCount: string>>"
    ),
}

BAD_BODY = "_unparsed"


def body_schema(kind: str) -> str:
    return f"items array<{ITEM_SCHEMAS[kind]}>, nextPageToken string, {BAD_BODY} string"


def table_of(kind: str) -> str:
    return f"{kind}_pages"


def parse_body(body: Column, kind: str) -> Column:
    return F.from_json(body, body_schema(kind), {"columnNameOfCorruptRecord": BAD_BODY, "mode": "PERMISSIVE"})


def body_parses(body: Column) -> Column:
    """Whether a body is one complete JSON value, whatever the types of its fields."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def parsed_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Pages with status 200 and a body, with the body parsed into ``page`` and
    ``parses`` telling whether it is complete JSON."""
    ok = pages.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    return ok.select(
        "batch_id",
        "request_key",
        "page_no",
        "fetched_at",
        parse_body(F.col("body"), kind).alias("page"),
        body_parses(F.col("body")).alias("parses"),
    )


def counted_pages(pages: DataFrame, kind: str) -> DataFrame:
    """The latest-fetched good page of every (request_key, page_no).

    Output: request_key, page_no, fetched_at, batch_id, items (array),
    next_page_token. Copies of one fetch (same key, page and time) are
    identical, so the choice among them does not matter.
    """
    good = parsed_pages(pages, kind).where("parses")
    w = Window.partitionBy("request_key", "page_no").orderBy(F.col("fetched_at").desc())
    return (
        good.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "request_key",
            "page_no",
            "fetched_at",
            "batch_id",
            F.col("page.items").alias("items"),
            F.col("page.nextPageToken").alias("next_page_token"),
        )
    )


def page_items(pages: DataFrame, kind: str) -> DataFrame:
    """One row per item of every counted page, with its 0-based position."""
    counted = counted_pages(pages, kind)
    return counted.select(
        "request_key",
        "page_no",
        "fetched_at",
        "next_page_token",
        F.posexplode("items").alias("item_pos", "item"),
    )


def unparsed_counts(pages_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per page table: pages with status 200 and a body that does not parse."""
    parts = [
        parsed_pages(df, kind)
        .agg(F.count_if(~F.col("parses")).alias("unparsed_pages"))
        .select(F.lit(table_of(kind)).alias("table_name"), "unparsed_pages")
        for kind, df in pages_by_kind.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def author_id(raw: Column) -> Column:
    """Author channel id from ``authorChannelId``: the object's ``value`` or the bare string."""
    trimmed = F.ltrim(raw)
    return F.when(trimmed.startswith("{"), F.get_json_object(raw, "$.value")).otherwise(raw)


def to_int(text: Column) -> Column:
    """A decimal integer given as text, NULL if it is not one."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
