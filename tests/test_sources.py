"""Table access: one-row peeks, parameterised SQL and saved matrices read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crowdsift.plans import jobs
from crowdsift.sources.matrices import read_matrix
from crowdsift.sources.tables import SCHEMAS, peek, sql_query

from comparison import rows_close


def test_peek_returns_one_row_of_the_declared_schema(spark, small_dir):
    for name in SCHEMAS:
        df = peek(spark, small_dir, name)
        assert df.count() <= 1
        assert df.schema.simpleString() == spark.createDataFrame([], SCHEMAS[name]).schema.simpleString()


def test_peek_rejects_unknown_tables(spark, small_dir):
    with pytest.raises(ValueError):
        peek(spark, small_dir, "comments; DROP TABLE comments")


def test_sql_parameters_are_bound(spark, small_dir):
    q = "SELECT count(*) AS n FROM comments WHERE videoId = :vid"
    vid = spark.read.parquet(os.path.join(small_dir, "comments.parquet")).first()["videoId"]
    want = spark.read.parquet(os.path.join(small_dir, "comments.parquet")).where(F.col("videoId") == vid).count()
    assert sql_query(spark, small_dir, q, {"vid": vid}).first()["n"] == want
    # A value that would break quoting if pasted into the text is only ever a value.
    assert sql_query(spark, small_dir, q, {"vid": "x' OR '1'='1"}).first()["n"] == 0


def test_channel_activity_threshold_matches_dataframe_version(spark, small_dir):
    got = jobs.sql_query(spark, small_dir, min_comments=3).collect()
    c = jobs.current_comments(spark, small_dir)
    v = spark.read.parquet(os.path.join(small_dir, "videos.parquet"))
    want = (
        c.join(v.select("videoId", "channelId"), "videoId")
        .groupBy("channelId")
        .agg(F.countDistinct("commentId").alias("comments"), F.countDistinct("commenterId").alias("commenters"),
             F.countDistinct("videoId").alias("videos"))
        .where("comments >= 3")
        .collect()
    )
    assert rows_close([tuple(r) for r in got], [tuple(r) for r in want])


def test_matrix_round_trip_keeps_ids_as_text(spark, scratch):
    # Made-up matrix rows: ids that look numeric, a missing value and a negative value.
    rows = [("00123", 1.5, 3), ("456", None, 0), ("abc", -2.25, 7)]
    df = spark.createDataFrame(rows, "userId string, latency double, comment_count int")
    csv_path = os.path.join(scratch, "m_all.csv")
    pq_path = os.path.join(scratch, "m_all.parquet")
    df.write.option("header", True).csv(csv_path)
    df.write.parquet(pq_path)
    for path in (csv_path, pq_path):
        back = read_matrix(spark, path)
        assert dict(back.dtypes)["userId"] == "string"
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r)
    typed = read_matrix(spark, csv_path, "userId string, latency double, comment_count int")
    assert sorted(tuple(r) for r in typed.collect()) == sorted(rows)


def test_sql_without_parameters_sees_every_keyed_table(spark, small_dir):
    for name in SCHEMAS:
        got = sql_query(spark, small_dir, f"SELECT count(*) AS n FROM {name}").first()["n"]
        assert got == spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
