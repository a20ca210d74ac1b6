"""Crawl pages to keyed rows, keyed-table maintenance and the streaming load.

Page bodies here are made up for the tests: small JSON documents shaped like
the platform's responses, including a truncated body, a failed fetch and both
forms of author id.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from crowdsift.operators import ingest as ig
from crowdsift.plans import crawl
from crowdsift.sources.pages import PAGE_SCHEMA, counted_pages
from crowdsift.sources.tables import SCHEMAS
from crowdsift.streaming import crawl_stream

T = dt.datetime(2025, 2, 1)


def comment(cid, author, text, published="2025-01-10T10:00:00Z", updated=None, parent=None, author_form="object"):
    snippet = {
        "authorDisplayName": "@" + author,
        "videoId": "vid00000001",
        "textOriginal": text,
        "likeCount": 3,
        "publishedAt": published,
        "updatedAt": updated or published,
    }
    if author_form == "object":
        snippet["authorChannelId"] = {"value": author}
    elif author_form == "string":
        snippet["authorChannelId"] = author
    if parent:
        snippet["parentId"] = parent
    return {"id": cid, "snippet": snippet}


def thread(tid, author, replies=()):
    item = {"id": tid, "snippet": {"videoId": "vid00000001", "topLevelComment": comment(tid, author, "top " + tid),
                                   "totalReplyCount": len(replies)}}
    if replies:
        item["replies"] = {"comments": list(replies)}
    return item


def page(key, page_no, items, fetched_hours=0, status=200, body=None, token=None):
    doc = {"items": items}
    if token:
        doc["nextPageToken"] = token
    text = body if body is not None else json.dumps(doc)
    return (1, key, page_no, T + dt.timedelta(hours=fetched_hours), status, text if status == 200 else None)


def page_tables(spark):
    channel = [page("@news", 0, [{"id": "UCchan", "contentDetails": {"relatedPlaylists": {"uploads": "UUchan"}}}]),
               page("@gone", 0, [])]
    upload = [page("UUchan", p, [{"contentDetails": {"videoId": f"vid0000000{p}", "videoPublishedAt": "2025-01-09T08:00Z"},
                                  "snippet": {"title": f"t{p}"}}]) for p in range(5)]
    video = [page("vid00000000,vid00000001", 0, [
        {"id": "vid00000001", "snippet": {"title": "Video", "publishedAt": "2025-01-09T08:00:00Z",
                                          "channelId": "UCchan", "channelTitle": "News"}}])]
    replies = [comment("t1.r1", "UCbob", "reply", parent="t1", author_form="string"),
               comment("t1.r2", "UCghost", "reply 2", parent="t1", updated="2025-01-11T00:00:00Z")]
    thread_rows = [
        page("vid00000001", 0, [thread("t1", "UCann", replies), thread("t2", "UCnobody")]),
        page("vid00000001", 1, [], status=500),
        page("vid00000001", 1, [thread("t3", "UCann")], fetched_hours=1),
        page("vid00000001", 2, [], body='{"items": [{"id": "t4"'),  # truncated on purpose
    ]
    account = [page("UCann,UCbob,UCghost", 0, [
        {"id": "UCann", "snippet": {"title": "Ann", "publishedAt": "2017-09-14T21:40:05Z"},
         "statistics": {"subscriberCount": "731", "videoCount": "12", "hiddenSubscriberCount": False}},
        {"id": "UCbob", "snippet": {"title": "Bob", "publishedAt": "2021-01-01T00:00:00Z"},
         "statistics": {"videoCount": "many", "hiddenSubscriberCount": True}},
    ])]

    def make(rows):
        return spark.createDataFrame(rows, PAGE_SCHEMA)

    return {"channel": make(channel), "upload": make(upload), "video": make(video),
            "thread": make(thread_rows), "account": make(account)}


def test_counted_pages_skip_failures_and_truncated_bodies(spark):
    pages = page_tables(spark)
    got = sorted((r["request_key"], r["page_no"]) for r in counted_pages(pages["thread"], "thread").collect())
    assert got == [("vid00000001", 0), ("vid00000001", 1)]


def test_thread_flatten_rows(spark):
    flat = {r["commentId"]: r for r in ig.thread_flatten(page_tables(spark)["thread"]).collect()}
    assert set(flat) == {"t1", "t1.r1", "t1.r2", "t2", "t3"}
    assert flat["t1"]["threadId"] is None and flat["t1"]["is_reply"] is False
    assert flat["t1.r1"]["threadId"] == "t1" and flat["t1.r1"]["authorId"] == "UCbob"
    assert flat["t1.r2"]["is_edited"] is True and flat["t1"]["is_edited"] is False


def test_author_enrich_inner_and_outer(spark):
    pages = page_tables(spark)
    flat = ig.thread_flatten(pages["thread"])
    inner = {r["commentId"]: r for r in ig.author_enrich(flat, pages["account"]).collect()}
    outer = {r["commentId"]: r for r in ig.author_enrich(flat, pages["account"], keep_unknown=True).collect()}
    assert set(inner) == {"t1", "t1.r1", "t3"}
    assert inner["t1"]["author_sub_count"] == 731 and inner["t1"]["author_video_count"] == 12
    assert inner["t1.r1"]["author_sub_count"] == -1 and inner["t1.r1"]["author_video_count"] is None
    assert set(outer) == {"t1", "t1.r1", "t1.r2", "t2", "t3"}
    assert outer["t2"]["author_created_at"] is None


def test_channel_uploads_and_caps(spark):
    pages = page_tables(spark)
    uploads = ig.channel_uploads(pages["channel"], pages["upload"]).collect()
    assert len(uploads) == 5 and {r["handle"] for r in uploads} == {"@news"}
    assert uploads[0]["video_published_at"].second == 0
    capped = ig.collection_caps(pages["upload"], pages["thread"]).collect()
    assert sorted(r["page_no"] for r in capped if r["kind"] == "upload") == [0, 1, 2]
    assert {(r["page_no"], r["replies"]) for r in capped if r["kind"] == "thread"} == {(0, 2), (1, 0)}


def test_crawl_load_is_replay_safe(spark, scratch):
    pages = page_tables(spark)
    target, quarantine = os.path.join(scratch, "tables"), os.path.join(scratch, "rejected")
    at = dt.datetime(2025, 3, 1, 12, 0, 0)
    first = crawl.load_crawl(spark, pages, target, quarantine, at=at)
    assert first.version == "crawl:[2025-03-01 12:00:00]"
    assert first.appended["comments"] == 3 and first.appended["accounts"] == 2
    again = crawl.load_crawl(spark, pages, target, quarantine, at=at)
    assert sum(again.appended.values()) == 0
    stored = spark.read.parquet(os.path.join(target, "comments.parquet"))
    assert stored.count() == 3 and stored.select("versionName").distinct().count() == 1


def test_children_of_rejected_parents_are_quarantined(spark, scratch):
    pages = page_tables(spark)
    named = F.regexp_replace("body", '"News"', '"A channel name that is far too long"')
    pages["video"] = pages["video"].withColumn("body", named)
    target, quarantine = os.path.join(scratch, "tables"), os.path.join(scratch, "rejected")
    report = crawl.load_crawl(spark, pages, target, quarantine)
    assert report.rejected == {"channels": 1, "accounts": 0, "videos": 1, "comments": 3}
    assert report.appended == {"channels": 0, "accounts": 2, "videos": 0, "comments": 0}
    reasons = {tuple(r.failed) for r in spark.read.parquet(os.path.join(quarantine, "comments")).collect()}
    assert reasons == {("videoId",)}


def test_validation_quarantines_and_strict_mode(spark):
    rows = [("UCok", "fine name"), ("UCbad", "a channel name much longer than allowed"), (None, "no id")]
    df = spark.createDataFrame(rows, SCHEMAS["channels"])
    valid, rejected = ig.split_valid(df, "channels")
    assert [r["channelId"] for r in valid.collect()] == ["UCok"]
    assert sorted(tuple(r["failed"]) for r in rejected.collect()) == [("channelId",), ("channelName",)]
    with pytest.raises(ig.ValidationError):
        ig.check_strict(df, "channels")


def test_cascade_delete_depths(spark):
    rows = [("a", "U1", None), ("b", "U2", "a"), ("c", "U3", "b"), ("d", "U3", None), ("a", "U9", None)]
    comments = spark.createDataFrame(rows, "commentId string, commenterId string, threadId string")
    users = spark.createDataFrame([("U1",)], "userId string")
    got = {r["commentId"]: r["depth"] for r in ig.cascade_delete(comments, users).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_rekey_keeps_row_count(spark):
    comments = spark.createDataFrame([("c1", "u1"), ("c1", "u1"), ("c2", "u2")], "commentId string, commenterId string")
    mapping = spark.createDataFrame([("u1", "U1")], "old_id string, new_id string")
    got = sorted(tuple(r) for r in ig.rekey_column(comments, "commenterId", mapping).collect())
    assert got == [("c1", "U1"), ("c1", "U1"), ("c2", "u2")]


def test_stream_equals_batch_and_restarts_without_doubling(spark, scratch):
    pages = page_tables(spark)
    arrivals = os.path.join(scratch, "pages")
    # First arrival: everything except the second thread page; it arrives later.
    for kind, df in pages.items():
        part = df.where(~((F.lit(kind) == "thread") & (F.col("page_no") == 1)))
        part.write.mode("append").parquet(os.path.join(arrivals, f"{kind}_pages.parquet"))
    paths = crawl_stream.StreamPaths(os.path.join(scratch, "log"), os.path.join(scratch, "ckpt"))
    crawl_stream.run_stream(spark, arrivals, paths)
    early = {r["commentId"] for r in crawl_stream.current_comments(spark, paths.page_log).collect()}
    assert "t3" not in early
    late = pages["thread"].where(F.col("page_no") == 1)
    late.write.mode("append").parquet(os.path.join(arrivals, "thread_pages.parquet"))
    crawl_stream.run_stream(spark, arrivals, paths)
    crawl_stream.run_stream(spark, arrivals, paths)  # a restart with nothing new
    streamed = sorted(tuple(r) for r in crawl_stream.current_comments(spark, paths.page_log).collect())
    batch = sorted(tuple(r) for r in crawl.crawl_comments(pages).collect())
    assert streamed == batch
    target = os.path.join(scratch, "tables")
    at = dt.datetime(2025, 3, 2)
    assert crawl_stream.append_comments(spark, paths.page_log, target, "crawl:[2025-03-02 00:00:00]", at) == len(batch)
    assert crawl_stream.append_comments(spark, paths.page_log, target, "crawl:[2025-03-02 00:00:00]", at) == 0
