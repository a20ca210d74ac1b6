"""Exact quantiles in ranges, JSON pages, first writes on append, and stored features of two folders."""

from __future__ import annotations

import glob
import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from crowdsift.functions.ranking import exact_quantiles
from crowdsift.operators.preprocess import FeatureGroupPreprocessor
from crowdsift.plans import jobs, matrix_build
from crowdsift.sources.pages import body_parses


def test_quantiles_of_long_columns_match_numpy(spark):
    rng = random.Random(3)
    ties = [rng.choice([0.0, 1.0, 1.0, 7.5]) for _ in range(3000)]
    spread = [rng.gauss(0, 1) if i % 9 else None for i in range(3000)]
    df = spark.createDataFrame(list(zip(ties, spread, [None] * 3000)), "ties double, spread double, none double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    for most in (20, 1_000_000):
        found = exact_quantiles(df, ["ties", "spread", "none"], shares, most)
        assert found["none"] is None
        assert np.allclose(found["ties"], np.quantile(ties, shares))
        assert np.allclose(found["spread"], np.quantile([x for x in spread if x is not None], shares))


def test_a_body_counts_if_it_is_complete_json(spark):
    bodies = ['{"items": "text"}', '{"items": []}', '{"items": []} more', '{"items": [', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = rows.select("i", body_parses(F.col("body")).alias("ok")).collect()
    assert [r.ok for r in sorted(found)] == [True, True, False, False, False]


def test_stored_features_belong_to_their_folder(spark, data_root):
    counts = []
    for name in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, name)
        assert jobs.feature_store_materialize(spark, folder).count() == (n := jobs.comment_latency(spark, folder).count())
        counts.append(n)
    assert counts[0] != counts[1]


def test_weighted_latency_scaler_from_a_configuration(spark):
    columns = ["userId", "mean_latency_minutes", "valid_comment_count"]
    rows = [("a", 1.0, 9.0), ("b", 2.0, 9.0), ("c", 4.0, 9.0)]
    group = {"name": "g", "features": ["f"], "preprocessing": {"scaling_method": "weighted_inverse_robust", "epsilon": 0.0}}
    specs = matrix_build.group_specs({"feature_groups": [group]}, {"f": columns})
    df = spark.createDataFrame(rows, columns)
    found = FeatureGroupPreprocessor(specs).fit(df).transform(df).orderBy("userId").collect()
    # Equal weights cancel out: 1, 1/2 and 1/4 less their median, over their interquartile range of 3/8.
    assert np.allclose([r.weighted_inverse_latency for r in found], [4 / 3, 0.0, -2 / 3])


def test_a_build_that_clears_stored_features_stores_them_again(spark, small_dir, scratch):
    tables = jobs.keyed_tables(spark, small_dir)
    group = matrix_build._group("counts", ["comment_count"], "robust", 0.9)
    config = {**matrix_build.CONFIGS["v5"], "feature_groups": [group]}
    for run in ("first", "second"):
        matrix_build.run(spark, tables, config, f"{scratch}/{run}", store_root=f"{scratch}/store")
    assert len(glob.glob(f"{scratch}/store/**/_SUCCESS", recursive=True)) > 2
    assert spark.read.csv(f"{scratch}/second", recursiveFileLookup=True).count() > 0
