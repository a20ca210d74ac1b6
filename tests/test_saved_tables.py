"""Jobs that store tables: what they write, read back, and that running them again changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from crowdsift.operators import community
from crowdsift.operators.history import comment_history
from crowdsift.plans import jobs, load_scoring
from crowdsift.sources.tables import SCHEMAS, read_table

START = dt.datetime(2025, 1, 1)


def rows_of(frame) -> list[str]:
    return sorted(map(str, frame.select(sorted(frame.columns)).collect()))


def test_first_writes_are_appended_once(spark, small_dir, scratch):
    first = jobs.comments_first_write(spark, small_dir, scratch).count()
    assert jobs.comments_first_write(spark, small_dir, scratch).count() == first
    assert first == read_table(spark, small_dir, "comments").select("commentId").distinct().count()


def test_a_replayed_snapshot_is_the_same(spark, small_dir, scratch):
    once = jobs.comments_upsert(spark, small_dir, scratch)
    assert rows_of(jobs.comments_upsert(spark, small_dir, scratch, once)) == rows_of(once)
    assert len(os.listdir(scratch)) == 2


def test_deleted_rows_are_gone(spark, small_dir, scratch):
    deleted = jobs.cascade_delete(spark, small_dir, scratch)
    comments, accounts = (read_table(spark, scratch, name) for name in ("comments", "accounts"))
    assert deleted.count() > 0 and accounts.where("subCount = -1").isEmpty() and not comments.isEmpty()
    assert comments.join(deleted, F.col("threadId") == deleted["commentId"]).isEmpty()
    assert comments.join(deleted, "commentId").isEmpty()


def test_rekeyed_tables_agree(spark, small_dir, scratch):
    jobs.cascade_rekey(spark, small_dir, scratch)
    for name in ("accounts", "comments"):
        assert read_table(spark, scratch, name).count() == read_table(spark, small_dir, name).count()
    assert read_table(spark, scratch, "accounts").where("userId <> upper(userId)").isEmpty()


def test_failing_rows_are_quarantined(spark, small_dir, scratch):
    jobs.validate_rows(spark, small_dir, scratch)
    for name in SCHEMAS:
        valid = read_table(spark, f"{scratch}/valid", name)
        rejected = spark.read.parquet(f"{scratch}/quarantine/{name}.parquet")
        assert valid.count() + rejected.count() == read_table(spark, small_dir, name).count()
        assert rejected.where("size(failed) = 0").isEmpty()


def test_a_crawl_fills_the_keyed_tables(spark, small_dir, scratch):
    found = jobs.crawl_ingest(spark, small_dir, scratch)
    loaded = read_table(spark, f"{scratch}/tables", "comments")
    assert loaded.count() > 0 and loaded.join(found, "commentId", "left_anti").isEmpty()
    for parent, key in (("accounts", "commenterId"), ("videos", "videoId")):
        parents = read_table(spark, f"{scratch}/tables", parent)
        assert loaded.join(parents, loaded[key] == parents[parents.columns[0]], "left_anti").isEmpty()
    assert read_table(spark, f"{scratch}/tables", "load_versions").count() == 1


def test_a_streamed_crawl_fills_the_keyed_tables(spark, small_dir, scratch):
    out = os.path.join(scratch, "streamed")
    streamed = {r["commentId"] for r in jobs.crawl_ingest_stream(spark, small_dir, out).collect()}
    stored = [r["commentId"] for r in read_table(spark, f"{out}/tables", "comments").collect()]
    assert len(stored) == len(set(stored)) and set(stored) <= streamed and len(stored) > 0.9 * len(streamed) > 0


def test_both_sides_of_a_split_are_stored(spark, small_dir, scratch):
    split = jobs.train_test_split(spark, small_dir, scratch)
    sides = {side: spark.read.parquet(f"{scratch}/{side}") for side in ("train", "test")}
    assert all(rows.count() == split.where(F.col("split") == side).count() for side, rows in sides.items())
    assert sides["test"].columns == jobs.feature_join(spark, small_dir).columns
    mean, spread = spark.read.parquet(f"{scratch}/train_scaled").agg(F.avg("comment_count"), F.stddev_pop("comment_count")).first()
    assert mean == pytest.approx(0, abs=1e-9) and spread == pytest.approx(1)


def test_rankings_and_profiles_are_stored(spark, small_dir, scratch):
    ranking = jobs.anomaly_ranking(spark, small_dir, f"{scratch}/a")
    top = spark.read.parquet(f"{scratch}/a/most_anomalous")
    assert top.count() == 10 and top.agg(F.max("anomaly_rank")).first()[0] <= 11
    assert rows_of(spark.read.parquet(f"{scratch}/a/ranking")) == rows_of(ranking)
    jobs.feature_profile(spark, small_dir, f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b/profile").count() == len(spark.read.parquet(f"{scratch}/b/matrix").columns) - 1


def plain_history(rows: list[tuple]) -> list[tuple]:
    found = []
    for key in {r[0] for r in rows}:
        states = []
        for row in sorted({r for r in rows if r[0] == key}, key=lambda r: r[-1]):
            if not states or states[-1][1:9] != row[1:9]:
                states.append(row)
        for i, state in enumerate(states):
            until = states[i + 1][-1] if i + 1 < len(states) else None
            found.append((key, state[-1], until, i > 0 and state[8] != states[i - 1][8]))
    return sorted(found, key=str)


def test_history_has_a_row_for_each_state(spark, small_dir, scratch):
    rng = random.Random(2)
    rows = []
    for c in range(30):
        for day in rng.sample(range(20), 6):
            text, likes = rng.choice(["a", "A", "a "]), rng.choice([None, 1])
            rows += [(f"c{c}", "u", "v", False, None, START, None, likes, text, f"load{day}", START + dt.timedelta(days=day))] * rng.choice([1, 2])
    found = comment_history(spark.createDataFrame(rows, SCHEMAS["comments"])).collect()
    assert sorted(((r.commentId, r.valid_from, r.valid_to, r.text_changed) for r in found), key=str) == plain_history(rows)
    stored = jobs.comment_history(spark, small_dir, scratch)
    assert stored.where("valid_to IS NULL").count() == stored.select("commentId").distinct().count()


def test_new_loads_are_scored_by_the_saved_model(spark, small_dir, scratch):
    tables = jobs.keyed_tables(spark, small_dir)
    version = load_scoring.latest_version(read_table(spark, small_dir, "load_versions"))
    scores = load_scoring.score_new_load(tables, version, f"{scratch}/a")
    comments = tables["comments"]
    of_load = comments.where(F.col("versionName") == version).select("userId").distinct()
    earlier = comments.where(F.col("versionName") != version).select("userId").distinct()
    assert rows_of(scores.select("userId")) == rows_of(of_load)
    assert scores.where("is_new").join(earlier, "userId").isEmpty()
    assert scores.where("is_anomaly <> (anomaly_score < 0)").isEmpty()
    # Twice the new comments change neither the model nor what it was fitted on.
    more = comments.where(F.col("versionName") == version).withColumn("commentId", F.concat("commentId", F.lit("x")))
    load_scoring.score_new_load(tables | {"comments": comments.unionByName(more)}, version, f"{scratch}/b")
    for part in ("training.parquet", "model/nodes", "model/settings"):
        assert rows_of(spark.read.parquet(f"{scratch}/a/{part}")) == rows_of(spark.read.parquet(f"{scratch}/b/{part}"))


def test_scoring_a_load_reads_each_comment_once(spark, small_dir, scratch):
    tables = jobs.keyed_tables(spark, small_dir)
    reads, version = spark.sparkContext.accumulator(0), load_scoring.latest_version(read_table(spark, small_dir, "load_versions"))

    def seen(_):
        reads.add(1)
        return True

    comments = tables["comments"]
    counted = comments.where(F.udf(seen, "boolean").asNondeterministic()("commentId"))
    load_scoring.score_new_load(tables | {"comments": counted}, version, scratch)
    assert reads.value == comments.count()


def test_a_last_merge_of_tiny_gain_is_kept(spark):
    """Beside a very heavy pair, joining two pairs of users raises modularity by less than 1e-7."""
    edges = [("h1", "h2", 1e9), ("a", "b", 3.0), ("c", "d", 3.0), ("b", "c", 2.0)]
    edges = spark.createDataFrame(edges, "userId1 string, userId2 string, weight double")
    users = spark.createDataFrame([(u,) for u in ("a", "b", "c", "d", "h1", "h2", "alone")], "userId string")
    found = {r.userId: r.community for r in community.louvain(edges, users).collect()}
    assert found["a"] == found["b"] == found["c"] == found["d"] != found["h1"] == found["h2"]
    assert len(set(found.values())) == 3
