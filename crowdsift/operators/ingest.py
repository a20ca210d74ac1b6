"""From saved crawl pages to keyed rows, and keyed-table maintenance.

The crawl walks channel handle -> uploads playlist -> video ids -> comment
threads -> comment authors. Here each step is a join between item tables
exploded from the counted pages (see ``sources.pages``); no step calls out or
loops per record. Page-count caps are ``row_number() <= cap`` filters, which
Spark evaluates with a partial per-key limit before the shuffle, so a video
with a huge number of thread pages sends only ``cap`` pages per map task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.functions.timeparts import parse_utc
from crowdsift.session import checkpoint_dir
from crowdsift.sources.pages import author_id, counted_pages, page_items, to_int

# Page-count limits of a crawl: upload pages per playlist, thread pages per video.
UPLOAD_PAGE_CAP = 3
THREAD_PAGE_CAP = 8


# ---------------------------------------------------------------------------
# Page scan


def item_id(kind: str, item: Column) -> Column:
    """The id an item is known by: the video id for upload items, else ``id``."""
    return item["contentDetails"]["videoId"] if kind == "upload" else item["id"]


def api_page_scan(pages_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """One row per item of every counted page of every kind."""
    out = None
    for kind, pages in pages_by_kind.items():
        items = page_items(pages, kind).select(
            F.lit(kind).alias("kind"),
            "request_key",
            "page_no",
            F.col("item_pos").cast("int").alias("item_pos"),
            item_id(kind, F.col("item")).alias("item_id"),
            "next_page_token",
        )
        out = items if out is None else out.unionByName(items)
    return out


# ---------------------------------------------------------------------------
# Channels, uploads and videos


def channel_playlists(channel_pages: DataFrame, handles: Iterable[str] | None = None) -> DataFrame:
    """handle -> channelId and uploads playlist, from the first item of the
    handle's first counted page. Handles with no item give no row."""
    pages = counted_pages(channel_pages, "channel")
    if handles is not None:
        pages = pages.where(F.col("request_key").isin(list(handles)))
    first = pages.where(F.size("items") > 0).select(
        F.col("request_key").alias("handle"),
        "page_no",
        F.col("items")[0].alias("item"),
    )
    best = first.groupBy("handle").agg(F.min_by(F.col("item"), F.col("page_no")).alias("item"))
    return best.select(
        "handle",
        F.col("item.id").alias("channelId"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlistId"),
    ).where(F.col("playlistId").isNotNull())


def upload_items(upload_pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Items of counted upload pages; with ``cap``, only each playlist's first
    ``cap`` pages by page_no."""
    pages = counted_pages(upload_pages, "upload")
    if cap is not None:
        pages = first_pages(pages, cap)
    return pages.select(
        F.col("request_key").alias("playlistId"),
        "page_no",
        "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    ).select(
        "playlistId",
        "page_no",
        "fetched_at",
        F.col("item.contentDetails.videoId").alias("videoId"),
        parse_utc(F.col("item.contentDetails.videoPublishedAt")).alias("video_published_at"),
        F.col("item.snippet.title").alias("title"),
    )


def first_pages(pages: DataFrame, cap: int) -> DataFrame:
    """Each request_key's ``cap`` counted pages with the smallest page_no."""
    w = Window.partitionBy("request_key").orderBy("page_no")
    return pages.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= int(cap)).drop("_rank")


def channel_uploads(
    channel_pages: DataFrame,
    upload_pages: DataFrame,
    handles: Iterable[str] | None = None,
    cap: int | None = None,
) -> DataFrame:
    """One row per (handle, upload item) of the handle's uploads playlist."""
    playlists = channel_playlists(channel_pages, handles)
    uploads = upload_items(upload_pages, cap)
    return playlists.join(uploads, "playlistId", "inner").select(
        "handle", "channelId", "playlistId", "page_no", "videoId", "video_published_at", "title"
    )


def collection_caps(
    upload_pages: DataFrame,
    thread_pages: DataFrame,
    upload_cap: int = UPLOAD_PAGE_CAP,
    thread_cap: int = THREAD_PAGE_CAP,
) -> DataFrame:
    """Pages a crawl keeps: the first ``upload_cap`` upload pages per playlist
    and the first ``thread_cap`` thread pages per video, with item and
    embedded-reply counts. Replies never count toward a cap."""

    def items_count() -> Column:
        return F.coalesce(F.size("items"), F.lit(0)).cast("int")

    uploads = first_pages(counted_pages(upload_pages, "upload"), upload_cap).select(
        F.lit("upload").alias("kind"), "request_key", "page_no", items_count().alias("items"),
        F.lit(0).alias("replies"),
    )
    reply_sizes = F.transform(
        F.coalesce(F.col("items"), F.array()),
        lambda t: F.coalesce(F.size(t["replies"]["comments"]), F.lit(0)),
    )
    threads = first_pages(counted_pages(thread_pages, "thread"), thread_cap).select(
        F.lit("thread").alias("kind"), "request_key", "page_no", items_count().alias("items"),
        F.aggregate(reply_sizes, F.lit(0), lambda acc, x: acc + x).cast("int").alias("replies"),
    )
    return uploads.unionByName(threads)


def video_items(video_pages: DataFrame) -> DataFrame:
    """Video details, one row per video id, from its latest-fetched counted page."""
    items = page_items(video_pages, "video").select(
        F.col("item.id").alias("videoId"),
        "fetched_at",
        "page_no",
        F.col("item.snippet.title").alias("title"),
        parse_utc(F.col("item.snippet.publishedAt")).alias("publishDate"),
        F.col("item.snippet.channelId").alias("channelId"),
        F.col("item.snippet.channelTitle").alias("channelName"),
    ).where(F.col("videoId").isNotNull())
    w = Window.partitionBy("videoId").orderBy(F.col("fetched_at").desc(), F.col("page_no").desc())
    return items.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "fetched_at", "page_no")


def video_enrich(uploads: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Title, publish time, channel id and name of every uploaded video that has
    details; uploads without details are dropped."""
    ids = uploads.select("videoId").distinct()
    return video_items(video_pages).join(ids, "videoId", "left_semi").select(
        "videoId", "title", "publishDate", "channelId", "channelName"
    )


# ---------------------------------------------------------------------------
# Threads and authors


def _comment_fields(c: Column) -> list[Column]:
    s = c["snippet"]
    return [
        c["id"].alias("commentId"),
        author_id(s["authorChannelId"]).alias("authorId"),
        s["authorDisplayName"].alias("author_name"),
        s["textOriginal"].alias("text"),
        to_int(s["likeCount"]).alias("like_count"),
        parse_utc(s["publishedAt"]).alias("published_at"),
        parse_utc(s["updatedAt"]).alias("updated_at"),
    ]


def thread_comments(pages: DataFrame) -> DataFrame:
    """One row per top-level comment and embedded reply of counted thread pages
    (``pages`` as returned by ``counted_pages``), before de-duplication."""
    threads = pages.select(
        "fetched_at", "page_no", "request_key", F.posexplode("items").alias("item_pos", "t")
    )
    top = F.struct(F.col("t.snippet.topLevelComment").alias("c"), F.lit(None).cast("string").alias("parent"))
    replies = F.transform(
        F.coalesce(F.col("t.replies.comments"), F.array()),
        lambda r: F.struct(r.alias("c"), F.col("t.id").alias("parent")),
    )
    rows = threads.select(
        "fetched_at",
        "page_no",
        "item_pos",
        F.col("t.snippet.videoId").alias("videoId"),
        F.posexplode(F.concat(F.array(top), replies)).alias("pos", "e"),
    )
    return rows.select(
        "fetched_at",
        "page_no",
        "item_pos",
        "pos",
        "videoId",
        F.col("e.parent").alias("threadId"),
        *_comment_fields(F.col("e.c")),
    ).where(F.col("commentId").isNotNull())


def latest_per_comment(rows: DataFrame) -> DataFrame:
    """Keep, per commentId, the row from the latest-fetched page."""
    w = Window.partitionBy("commentId").orderBy(
        F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("item_pos").asc(), F.col("pos").asc()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def thread_flatten(thread_pages: DataFrame, video_ids: DataFrame | None = None,
                   cap: int | None = None) -> DataFrame:
    """Flatten comment threads into one row per comment with video context.

    ``video_ids`` (a ``videoId`` column) restricts the pages read to those
    videos; ``cap`` keeps each video's first pages only.
    """
    pages = counted_pages(thread_pages, "thread")
    if video_ids is not None:
        pages = pages.join(video_ids.select(F.col("videoId").alias("request_key")).distinct(),
                           "request_key", "left_semi")
    if cap is not None:
        pages = first_pages(pages, cap)
    rows = latest_per_comment(thread_comments(pages))
    return rows.select(
        "commentId",
        "videoId",
        "threadId",
        (F.col("threadId").isNotNull() & (F.col("threadId") != "")).alias("is_reply"),
        "authorId",
        "author_name",
        "text",
        "like_count",
        "published_at",
        "updated_at",
        (~F.col("published_at").eqNullSafe(F.col("updated_at"))).alias("is_edited"),
    )


def account_items(account_pages: DataFrame) -> DataFrame:
    """Account details, one row per account id, from its latest-fetched counted page.

    A hidden subscriber count is -1; counts that are not decimal integers are NULL.
    """
    items = page_items(account_pages, "account").select(
        F.col("item.id").alias("accountId"),
        "fetched_at",
        "page_no",
        "item_pos",
        F.col("item.snippet.title").alias("username"),
        parse_utc(F.col("item.snippet.publishedAt")).alias("author_created_at"),
        F.when(F.lower(F.col("item.statistics.hiddenSubscriberCount")) == "true", F.lit(-1))
        .otherwise(to_int(F.col("item.statistics.subscriberCount")))
        .alias("author_sub_count"),
        to_int(F.col("item.statistics.videoCount")).alias("author_video_count"),
    ).where(F.col("accountId").isNotNull())
    w = Window.partitionBy("accountId").orderBy(
        F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("item_pos").asc()
    )
    return (
        items.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn", "fetched_at", "page_no", "item_pos")
    )


AUTHOR_COLUMNS = [
    "commentId",
    "videoId",
    "threadId",
    "authorId",
    "text",
    "published_at",
    "author_created_at",
    "author_sub_count",
    "author_video_count",
]


def author_enrich(flat: DataFrame, account_pages: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add account creation time, subscriber and video counts to each comment.

    By default comments whose author is missing or has no account item are
    dropped; with ``keep_unknown`` they keep their row with NULL account fields.
    """
    accounts = account_items(account_pages).drop("username")
    how = "left" if keep_unknown else "inner"
    joined = flat.join(accounts, flat["authorId"] == accounts["accountId"], how)
    return joined.select(*AUTHOR_COLUMNS)


# ---------------------------------------------------------------------------
# Keyed-table checks and maintenance

# Required (non-NULL) columns per keyed table.
REQUIRED = {
    "channels": ["channelId", "channelName"],
    "accounts": ["userId", "username", "createDate", "versionName"],
    "videos": ["videoId", "title", "publishDate", "channelId", "versionName"],
    "comments": ["commentId", "commenterId", "videoId", "isReply", "publishDate", "commentText", "versionName"],
    "load_versions": ["versionName", "createdAt"],
}

# Maximum length in characters of key and reference columns.
MAX_LENGTH = {
    "channelId": 40,
    "channelName": 24,
    "userId": 50,
    "username": 40,
    "videoId": 20,
    "commentId": 50,
    "commenterId": 50,
    "threadId": 50,
}


def violations(df: DataFrame, table: str) -> Column:
    """Sorted distinct names of the columns of a row that break a rule."""
    checks = []
    for c in df.columns:
        conds = []
        if c in REQUIRED.get(table, []):
            conds.append(F.col(c).isNull())
        if c in MAX_LENGTH:
            conds.append(F.length(F.col(c)) > MAX_LENGTH[c])
        if conds:
            bad = conds[0]
            for extra in conds[1:]:
                bad = bad | extra
            checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(c)))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``failed`` column naming broken columns)."""
    tagged = df.withColumn("_failed", violations(df, table))
    valid = tagged.where(F.size("_failed") == 0).drop("_failed")
    rejected = tagged.where(F.size("_failed") > 0).withColumnRenamed("_failed", "failed")
    return valid, rejected


class ValidationError(ValueError):
    pass


def check_strict(df: DataFrame, table: str) -> None:
    """Fail on the first row that breaks a rule."""
    bad = df.where(F.size(violations(df, table)) > 0).limit(1).collect()
    if bad:
        raise ValidationError(f"{table}: row {bad[0].asDict()} breaks a rule")


def validate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct failing row of each table: its first column and the
    columns it breaks."""
    out = None
    for name, df in tables.items():
        first = df.columns[0]
        part = (
            df.select(
                F.lit(name).alias("table_name"),
                F.col(first).cast("string").alias("row_key"),
                violations(df, name).alias("failed"),
            )
            .where(F.size("failed") > 0)
            .distinct()
        )
        out = part if out is None else out.unionByName(part)
    return out


# The seven references between keyed tables: (table, column, target table, target column).
FOREIGN_KEYS = [
    ("accounts", "versionName", "load_versions", "versionName"),
    ("videos", "versionName", "load_versions", "versionName"),
    ("comments", "versionName", "load_versions", "versionName"),
    ("videos", "channelId", "channels", "channelId"),
    ("comments", "commenterId", "accounts", "userId"),
    ("comments", "videoId", "videos", "videoId"),
    ("comments", "threadId", "comments", "commentId"),
]


def foreign_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose reference points at nothing; a NULL reference passes.

    Each reference is a ``left_anti`` join on the distinct referenced values,
    so every check shuffles only (key, value) pairs.
    """
    out = None
    for table, col, target, target_col in FOREIGN_KEYS:
        src = tables[table]
        first = src.columns[0]
        refs = src.select(F.col(first).cast("string").alias("row_key"), F.col(col).alias("missing_value")).where(
            F.col("missing_value").isNotNull()
        )
        keys = tables[target].select(F.col(target_col).alias("missing_value")).distinct()
        part = (
            refs.join(keys, "missing_value", "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                "row_key",
                F.lit(col).alias("column_name"),
                "missing_value",
            )
            .distinct()
        )
        out = part if out is None else out.unionByName(part)
    return out


def cascade_delete(
    comments: DataFrame,
    users: DataFrame,
    checkpoint: bool = True,
) -> DataFrame:
    """Comments removed when the accounts in ``users`` (a ``userId`` column) are
    deleted: their comments at depth 0, then replies to deleted comments at
    1 + the parent's depth (the smallest), until nothing more is deleted.

    Each level is one join of the newly deleted ids with the (commentId,
    threadId) edges; the accumulated set is checkpointed so that lineage
    stays short however deep the threads go.
    """
    if checkpoint:
        checkpoint_dir(comments.sparkSession)
    edges = comments.select("commentId", "threadId").where(F.col("threadId").isNotNull()).distinct()
    roots = (
        comments.join(users.select(F.col("userId").alias("commenterId")), "commenterId", "left_semi")
        .select("commentId")
        .distinct()
        .withColumn("depth", F.lit(0))
    )
    deleted = roots
    frontier = roots
    depth = 0
    while True:
        if checkpoint:
            deleted = deleted.checkpoint(eager=True)
        depth += 1
        children = (
            edges.join(frontier.select(F.col("commentId").alias("threadId")), "threadId", "left_semi")
            .select("commentId")
            .distinct()
            .join(deleted.select("commentId"), "commentId", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if checkpoint:
            children = children.checkpoint(eager=True)
        if children.isEmpty():
            break
        deleted = deleted.unionByName(children)
        frontier = children
    return deleted.select("commentId", F.col("depth").cast("int"))


def apply_delete(comments: DataFrame, accounts: DataFrame, users: DataFrame,
                 deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Comments and accounts with the deleted rows removed."""
    kept_comments = comments.join(deleted.select("commentId"), "commentId", "left_anti")
    kept_accounts = accounts.join(users.select("userId"), "userId", "left_anti")
    return kept_comments, kept_accounts


def rekey_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` by ``mapping.new_id`` where ``mapping.old_id`` matches.

    ``mapping`` has distinct ``old_id`` values, so row counts never change.
    """
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def cascade_rekey(comments: DataFrame, accounts: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carry changed account ids into accounts.userId and comments.commenterId."""
    return rekey_column(comments, "commenterId", mapping), rekey_column(accounts, "userId", mapping)
