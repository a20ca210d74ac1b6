"""Per-user features and preprocessing on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdsift.operators import features as fe
from crowdsift.operators import preprocess as pp
from crowdsift.sources.tables import SCHEMAS, first_write, last_write

T0 = dt.datetime(2025, 1, 1)


def comment_rows(spark, rows):
    """rows: (commentId, user, video, threadId, hour, text, loaded_day)."""
    data = [
        (cid, user, vid, thread is not None, thread, T0 + dt.timedelta(hours=hour), None, 0, text, "v",
         T0 + dt.timedelta(days=day))
        for cid, user, vid, thread, hour, text, day in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["comments"]).withColumn("userId", F.col("commenterId"))


def test_circular_mean_of_two_hours(spark):
    c = comment_rows(spark, [
        ("a1", "u1", "v", None, 0, "x", 0), ("a2", "u1", "v", None, 22, "x", 0),
        ("b1", "u2", "v", None, 23, "x", 0), ("b2", "u2", "v", None, 24, "x", 0),
    ])
    got = {r["userId"]: r["circular_mean_hour"] for r in fe.comment_hour_stats(c).collect()}
    assert got["u1"] == pytest.approx(23.0)
    assert got["u2"] == pytest.approx(23.5)


def test_balanced_hours_have_no_mean(spark):
    c = comment_rows(spark, [("a", "u", "v", None, 0, "x", 0), ("b", "u", "v", None, 12, "x", 0)])
    row = fe.comment_hour_stats(c).first()
    assert row["circular_mean_hour"] is None and row["mean_hour_deviance"] is None
    assert row["comment_count"] == 2


def test_hour_distance_goes_the_shorter_way_round(spark):
    from crowdsift.functions.circular import hour_distance

    hours = [x / 4 for x in range(96)]
    df = spark.createDataFrame([(h,) for h in hours], "h double")
    got = {r.h: r.d for r in df.select("h", hour_distance(F.col("h"), F.lit(21.5)).alias("d")).collect()}
    assert got == {h: min(abs(h + turn - 21.5) for turn in (0, 24)) for h in hours}


def test_first_and_last_write(spark):
    c = comment_rows(spark, [
        ("c1", "u1", "v", None, 1, "old", 0), ("c1", "u1", "v", None, 1, "new", 3),
        ("c1", "u1", "v", None, 1, "old", 0),  # an exact repeat of the first load
        ("c2", "u2", "v", None, 2, "only", 1),
    ])
    first = {r["commentId"]: r["commentText"] for r in first_write(c).collect()}
    last = {r["commentId"]: r["commentText"] for r in last_write(c).collect()}
    assert first == {"c1": "old", "c2": "only"}
    assert last == {"c1": "new", "c2": "only"}


def test_reply_ratio_and_thresholds(spark):
    c = comment_rows(spark, [
        ("a", "u1", "v", "t", 1, "x", 0), ("b", "u1", "v", "t", 2, "y", 0), ("c", "u1", "v", None, 3, "z", 0),
        ("d", "u2", "v", "t", 1, "x", 0),
    ])
    got = {r["userId"]: (r["reply_count"], r["toplevel_count"], r["reply_ratio"]) for r in fe.reply_ratio(c).collect()}
    assert got == {"u1": (2, 1, 2.0), "u2": (1, 0, None)}
    assert [r["userId"] for r in fe.reply_ratio(c, min_comments=2).collect()] == ["u1"]


def test_text_repetition_counts_copies(spark):
    rows = [(f"a{i}", "bot", "v", None, i, "same text", 0) for i in range(5)]
    rows += [("b1", "bot", "v", None, 1, "Same text", 0), ("b2", "bot", "v", None, 1, "same text ", 0)]
    rows += [("c1", "human", "v", None, 1, "one", 0), ("c2", "human", "v", None, 2, "two", 0)]
    got = {r["userId"]: r for r in fe.text_repetition_stats(comment_rows(spark, rows)).collect()}
    bot = got["bot"]
    assert (bot["max_duplicate_count"], bot["avg_duplicate_count"], bot["total_duplicates"], bot["comment_count"]) == (5, 5.0, 5, 7)
    assert bot["unique_comment_ratio"] == pytest.approx(3 / 7)
    human = got["human"]
    assert human["avg_duplicate_count"] is None and human["total_duplicates"] == 0


def test_latency_counts_negative_and_valid(spark):
    videos = spark.createDataFrame([("v", "t", T0, "ch", "v1", T0)], SCHEMAS["videos"])
    c = comment_rows(spark, [
        ("a", "u", "v", None, 1, "x", 0), ("b", "u", "v", None, 3, "x", 0), ("c", "u", "v", None, -2, "x", 0),
        ("d", "u", "missing-video", None, 5, "x", 0),
    ])
    row = fe.comment_latency(c, videos, stats=["mean", "std", "median", "min", "max", "counts"]).first()
    assert row["valid_comment_count"] == 2 and row["filtered_comment_count"] == 1
    assert row["mean_latency_minutes"] == pytest.approx(120.0)
    assert row["median_latency_minutes"] == pytest.approx(120.0)
    assert (row["min_latency_minutes"], row["max_latency_minutes"]) == (60.0, 180.0)


@pytest.mark.parametrize(
    "method,expected",
    [
        ("standard", [-0.8485, -0.5657, -0.2828, 1.6971]),
        ("minmax", [0.0, 0.1111, 0.2222, 1.0]),
        ("robust", [-0.5, -0.1667, 0.1667, 2.5]),
    ],
)
def test_scalers_on_one_two_three_ten(spark, method, expected):
    df = spark.createDataFrame([(f"u{i}", float(x)) for i, x in enumerate([1, 2, 3, 10])], "userId string, x double")
    got = [r["x"] for r in pp.scale(df, ["x"], method).orderBy("userId").collect()]
    assert got == pytest.approx(expected, abs=1e-4)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", 4.0)], "userId string, x double")
    for method in ("standard", "minmax", "robust"):
        assert {r["x"] for r in pp.scale(df, ["x"], method).collect()} == {0.0}


def test_impute_strategies(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 7.0), ("e", None)], "userId string, x double")
    fill = {s: pp.fill_values(df, ["x"], s)["x"] for s in ("mean", "median", "most_frequent")}
    assert fill == {"mean": 3.0, "median": 2.0, "most_frequent": 2.0}
    tie = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "userId string, x double")
    assert pp.fill_values(tie, ["x"], "most_frequent")["x"] == 1.0
    assert pp.fill_values(tie, ["x"], "median")["x"] == 2.0


def test_log_transform_nulls(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", None), ("c", -1.0)], "userId string, x double")
    got = {r["userId"]: r["x"] for r in pp.log_transform(df, ["x"]).collect()}
    assert got == {"a": 0.0, "b": None, "c": None}


def test_group_preprocessing_fits_on_train_only(spark):
    train = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 5.0), ("c", 3.0, 7.0)], "userId string, x double, y double")
    test = spark.createDataFrame([("d", 100.0, None)], "userId string, x double, y double")
    groups = [
        pp.GroupSpec("g1", ["x"], drop_if_null_pct=0.5, impute_strategy="median", scaling_method="standard"),
        pp.GroupSpec("g2", ["y", "x"], drop_if_null_pct=0.5, impute_strategy="median", scaling_method="minmax"),
    ]
    model = pp.FeatureGroupPreprocessor(groups).fit(train)
    assert model.output_columns == ["x", "y"]
    before = sorted(tuple(r) for r in model.transform(train).collect())
    out = model.transform(test).first()
    # y is filled with the training median (6) and scaled by the training range (5..7).
    assert out["y"] == pytest.approx(0.5)
    assert out["x"] > 10
    assert sorted(tuple(r) for r in model.transform(train).collect()) == before


def test_unknown_scaler_is_an_error():
    with pytest.raises(ValueError):
        pp.FeatureGroupPreprocessor([pp.GroupSpec("g", ["x"], scaling_method="quantile")])


def test_feature_plans_stay_in_the_jvm(spark, small_dir):
    from crowdsift.plans import jobs

    for name in ("comment_count", "comment_latency", "comment_hour_stats", "text_repetition_stats", "feature_join"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from crowdsift.plans import jobs

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(tuple(r) for r in jobs.text_repetition_stats(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(tuple(r) for r in jobs.text_repetition_stats(spark, small_dir).collect())
    assert a == b
