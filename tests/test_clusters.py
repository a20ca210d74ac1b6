"""Groups of users with similar behaviour, on planted groups."""

from __future__ import annotations

import numpy as np
import pytest

from crowdsift.operators import clusters


def test_planted_groups_are_found_and_described(spark):
    rng = np.random.default_rng(4)
    centres = rng.uniform(0, 6, (8, 3))
    x = np.expm1(np.abs(np.repeat(centres, [5, 10, 20, 40, 40, 40, 80, 200], axis=0) + rng.normal(0, 0.05, (435, 3))))
    x = np.hstack([x, np.full((435, 1), 7.0)])  # a feature without variation
    rows = [(f"u{i}", v.tolist()) for i, v in enumerate(x)]
    assigned = clusters.assign_clusters(spark.createDataFrame(rows, "userId string, features array<double>"))
    found = assigned.toPandas().set_index("userId").loc[[r[0] for r in rows]]
    z = np.stack(found.z)
    logs = np.log1p(x)
    assert z == pytest.approx((logs - logs.mean(0)) / np.where(logs.std(0) > 1e-12, logs.std(0), 1), abs=1e-6)
    planted = np.repeat(np.arange(8), [5, 10, 20, 40, 40, 40, 80, 200])
    spread = lambda own: sum(((z[own == c] - z[own == c].mean(0)) ** 2).sum() for c in np.unique(own))
    assert sorted(found.cluster.unique()) == list(range(8))
    assert spread(found.cluster.to_numpy()) <= 1.25 * spread(planted)

    names = ["a", "b", "c", "d"]
    report = clusters.describe_clusters(assigned, names).toPandas()
    assert len(report) == 32
    for i, name in enumerate(names):
        of_feature = report[report.feature == name]
        assert of_feature.user_count.sum() == 435
        assert of_feature.overall_mean.to_numpy() == pytest.approx(x[:, i].mean())
        assert (of_feature.user_count * of_feature.cluster_mean).sum() / 435 == pytest.approx(x[:, i].mean())
        assert (of_feature.user_count * of_feature.cluster_z).sum() == pytest.approx(0, abs=1e-6)


def test_few_distinct_users_make_few_groups(spark):
    few = spark.createDataFrame([("a", [1.0]), ("b", [1.0]), ("c", [5.0])], "userId string, features array<double>")
    found = {r.userId: r.cluster for r in clusters.assign_clusters(few).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert clusters.assign_clusters(few.limit(0)).count() == 0


def test_vectors_are_cached_only_while_a_fit_runs(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    rows = [(f"u{i}", [float(i % 7), float(i % 3)]) for i in range(50)]
    assigned = clusters.assign_clusters(spark.createDataFrame(rows, "userId string, features array<double>"), k=2, tries=1)
    assert assigned.count() == 50
    assert set(cached()) == before
