"""Graph, anomaly and embedding operators against brute-force versions on small built data."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crowdsift.operators import anomaly as an
from crowdsift.operators import community as cm
from crowdsift.operators import graph as gr
from crowdsift.operators import graph_features as gf
from crowdsift.operators import pairs as pr

T0 = dt.datetime(2025, 1, 1)


def edges_df(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "userId string, videoId string")


def brute_projection(pairs):
    by_video = {}
    for u, v in set(pairs):
        by_video.setdefault(v, set()).add(u)
    out = {}
    for users in by_video.values():
        for a, b in itertools.combinations(sorted(users), 2):
            out[(a, b)] = out.get((a, b), 0) + 1
    return out


def random_graph(seed=7, users=40, videos=12, hot=30):
    rng = random.Random(seed)
    pairs = [(f"u{rng.randrange(users):02d}", f"v{rng.randrange(videos)}") for _ in range(120)]
    pairs += [(f"u{i:02d}", "hot") for i in range(hot)]  # one video watched by most users
    pairs += [("lonely", "solo")]  # a user with no neighbour
    return pairs


def test_projection_matches_brute_force_with_small_blocks(spark):
    pairs = random_graph()
    got = {(r[0], r[1]): r[2] for r in gr.user_projection(edges_df(spark, pairs), block_size=4).collect()}
    assert got == brute_projection(pairs)


def test_empty_graph_is_an_error(spark):
    empty = spark.createDataFrame([], "userId string, videoId string")
    with pytest.raises(gr.EmptyGraphError):
        gr.user_video_graph(empty)


def test_sample_has_exact_size_and_is_seeded(spark):
    c = edges_df(spark, random_graph())
    n = c.count()
    a = sorted(tuple(r) for r in gr.user_video_graph(c, sample_size=25, seed=3).collect())
    b = sorted(tuple(r) for r in gr.user_video_graph(c, sample_size=25, seed=3).collect())
    assert len(a) == 25 and a == b
    assert len(gr.user_video_graph(c, sample_size=10 * n).collect()) == n


def pairs_move(found):
    """Whether the plan deals out rows again after pairs were counted."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan.split("FlatMapGroupsInArrow")[0]


def test_shared_video_pairs_stay_in_their_task(spark, monkeypatch):
    monkeypatch.setattr(pr, "CHUNK", 7)  # a few users at a time
    found = gr.user_projection(edges_df(spark, random_graph()), block_size=20)
    assert {(r[0], r[1]): r[2] for r in found.collect()} == brute_projection(random_graph())
    assert not pairs_move(found)


def test_co_commenting_pairs_stay_in_their_task(spark, monkeypatch):
    monkeypatch.setattr(pr, "CHUNK", 7)
    edges = edges_df(spark, random_graph()).withColumn("publishDate", F.lit(T0))
    found = gr.temporal_co_commenting(edges, min_videos=2, block_size=20)
    want = {pair: n for pair, n in brute_projection(random_graph()).items() if n >= 2}
    assert {(r[0], r[1]): r[2] for r in found.collect()} == want
    assert not pairs_move(found)


def test_co_commenting_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(150):
        user = f"u{rng.randrange(12)}"
        video = f"v{rng.randrange(4)}"
        minute = rng.randrange(0, 600)
        rows.append((user, video, T0 + dt.timedelta(minutes=minute)))
    rows.append(("u0", "v0", T0 + dt.timedelta(minutes=60)))
    rows.append(("u1", "v0", T0 + dt.timedelta(minutes=120)))  # exactly one window apart
    df = spark.createDataFrame(rows, "userId string, videoId string, publishDate timestamp")
    got = {
        (r[0], r[1]): (r[2], list(r[3]))
        for r in gr.temporal_co_commenting(df, window_minutes=60, min_videos=2, block_size=3).collect()
    }
    matched = {}
    for (u1, v1, t1), (u2, v2, t2) in itertools.product(rows, rows):
        if v1 == v2 and u1 < u2 and abs((t1 - t2).total_seconds()) <= 3600:
            matched.setdefault((u1, u2), set()).add(v1)
    want = {k: (len(v), sorted(v)) for k, v in matched.items() if len(v) >= 2}
    assert got == want


def brute_pagerank(pairs, alpha=0.85):
    proj = brute_projection(pairs)
    users = sorted({u for u, _ in set(pairs)})
    idx = {u: i for i, u in enumerate(users)}
    n = len(users)
    w = np.zeros((n, n))
    for (a, b), c in proj.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    deg = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[deg == 0].sum()
        flow = (r / np.where(deg > 0, deg, 1.0)) @ w
        nr = (1 - alpha) / n + alpha * (flow + dangling / n)
        if np.abs(nr - r).sum() < 1e-16:
            r = nr
            break
        r = nr
    return {u: r[idx[u]] for u in users}


@pytest.mark.parametrize("slice_size", [1_000_000, 7])
def test_pagerank_matches_power_iteration(spark, slice_size):
    pairs = random_graph()
    pairs += [(u, "popular") for u in sorted({u for u, _ in pairs})[:-2]]
    got = {r[0]: r[1] for r in gr.pagerank(edges_df(spark, pairs), slice_size=slice_size).collect()}
    want = brute_pagerank(pairs)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for u in want:
        assert got[u] == pytest.approx(want[u], rel=1e-4)


def test_pagerank_reads_its_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(user):
        read.add(1)
        return user

    edges = edges_df(spark, random_graph())
    gr.pagerank(edges.select(counted("userId").alias("userId"), "videoId")).collect()
    assert read.value == len(set(random_graph()))


def test_louvain_finds_planted_cliques(spark):
    pairs = []
    for group, users in (("a", range(0, 8)), ("b", range(8, 16))):
        for video in range(4):
            pairs += [(f"u{i:02d}", f"{group}{video}") for i in users]
    pairs += [("u00", "bridge"), ("u08", "bridge")]
    pairs += [("alone", "own")]
    edges = edges_df(spark, pairs)
    users = edges.select("userId").distinct()
    labels = cm.louvain(gr.user_projection(edges), users, seed=5)
    numbered = {r["userId"]: (r["communityId"], r["communitySize"]) for r in cm.number_communities(labels).collect()}
    first = {numbered[f"u{i:02d}"][0] for i in range(0, 8)}
    second = {numbered[f"u{i:02d}"][0] for i in range(8, 16)}
    assert len(first) == 1 and len(second) == 1 and first != second
    assert numbered["alone"][1] == 1
    assert sorted({c for c, _ in numbered.values()}) == list(range(3))


def test_shared_video_communities_need_no_pairs(spark, monkeypatch):
    """Two groups around a video that everybody watches; storing its pairs would take far more room than the comments."""
    rng = random.Random(4)
    pairs = [(f"u{i:03d}", f"{i % 2}-{v}") for i in range(120) for v in rng.sample(range(8), 4)]
    pairs += [(f"u{i:03d}", "popular") for i in range(120)] + [("alone", "own")]
    monkeypatch.setattr(gr, "user_projection", None)
    got = {r["userId"]: (r["communityId"], r["communitySize"]) for r in gf.communities(edges_df(spark, pairs)).collect()}
    assert {got[f"u{i:03d}"] for i in range(0, 120, 2)} == {(got["u000"][0], 60)}
    assert {got[f"u{i:03d}"] for i in range(1, 120, 2)} == {(got["u001"][0], 60)}
    assert got["alone"][1] == 1 and len({c for c, _ in got.values()}) == 3


def test_shared_video_communities_settle_in_few_rounds(spark, monkeypatch):
    """No user gains by a move in the end, and a graph without clear groups takes few tables on the way."""
    stored = []
    store = cm.materialize
    monkeypatch.setattr(cm, "materialize", lambda df: stored.append(1) or store(df))
    rng = random.Random(3)
    pairs = {(f"u{rng.randrange(150):03d}", f"v{int(30 * rng.random() ** 2)}") for _ in range(700)}
    found = {r["userId"]: r["community"] for r in cm.shared_video_communities(edges_df(spark, pairs)).collect()}
    assert len(stored) <= 30

    users = sorted(found)
    w = np.zeros((len(users), len(users)))
    for (a, b), n in brute_projection(pairs).items():
        w[users.index(a), users.index(b)] = w[users.index(b), users.index(a)] = n
    k, own = w.sum(axis=1), np.array([found[u] for u in users])
    surplus = w - np.outer(k, k) / k.sum()
    np.fill_diagonal(surplus, 0)
    towards = np.array([surplus[:, own == c].sum(axis=1) for c in np.unique(own)] + [np.zeros(len(users))])
    stays = towards[np.searchsorted(np.unique(own), own), np.arange(len(users))]
    assert (towards.max(axis=0) <= stays + 1e-6).all()


def test_blocks_of_users_agree_on_communities(spark):
    """Users in many small blocks still find both groups, from audiences and from pairs."""
    rng = random.Random(4)
    pairs = [(f"u{i:03d}", f"{i % 2}-{v}") for i in range(60) for v in rng.sample(range(8), 5)]
    edges = edges_df(spark, pairs)
    users = edges.select("userId").distinct()
    for labels in (cm.shared_video_communities(edges, block_size=20), cm.louvain(gr.user_projection(edges), users, block_size=200)):
        got = {r["userId"]: r["community"] for r in labels.collect()}
        assert len({got[f"u{i:03d}"] for i in range(0, 60, 2)}) == len({got[f"u{i:03d}"] for i in range(1, 60, 2)}) == 1
        assert len(set(got.values())) == 2


def test_isolation_forest_ranks_planted_outliers_lowest(spark):
    rng = np.random.default_rng(0)
    normal = [(f"n{i:03d}", rng.normal(0, 1, 3).tolist()) for i in range(300)]
    outliers = [(f"z{i}", [12.0 + i, -12.0, 9.0]) for i in range(5)]
    vectors = spark.createDataFrame(normal + outliers, "userId string, features array<double>")
    nodes = an.isolation_forest_fit(vectors, n_trees=50, max_samples=128, seed=1)
    assert nodes.select("tree").distinct().count() == 50
    model = an.IsolationForestModel.from_nodes(nodes, 128)
    model.fit_offset(vectors, 0.1)
    scores = model.score(vectors)
    lowest = {r["userId"] for r in scores.orderBy("anomaly_score").limit(5).collect()}
    assert lowest == {o[0] for o in outliers}
    flagged = scores.where("is_anomaly").count()
    assert abs(flagged - 0.1 * 305) <= 3


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0)], "userId string, anomaly_score double")
    got = {r["userId"]: r["anomaly_rank"] for r in an.anomaly_ranking(df.withColumn("is_anomaly", F.lit(False))).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}


def test_score_histogram_edges(spark):
    df = spark.createDataFrame(
        [("a", 0.0, True), ("b", 1.0, True), ("c", 5.0, False), ("d", 5.0, False)],
        "userId string, anomaly_score double, is_anomaly boolean",
    )
    rows = {(r["is_anomaly"], r["bin"]): r["users"] for r in an.score_distribution(df, bins=4).collect()}
    assert rows[(True, 1)] == 1 and rows[(True, 4)] == 1 and rows[(True, 2)] == 0
    assert rows[(False, 1)] == 2 and sum(v for (k, _), v in rows.items() if k is False) == 2


def test_louvain_goes_on_while_a_move_gains(spark):
    # With this seed, random subsets hold both vertices or none, which gains nothing.
    edges = spark.createDataFrame([("a", "b", 1.0)], "userId1 string, userId2 string, weight double")
    labels = cm.louvain(edges, spark.createDataFrame([("a",), ("b",)], "userId string"), seed=2).collect()
    assert len(labels) == 2 and len({r["community"] for r in labels}) == 1


def test_communities_of_pairs_separates_two_dense_groups(spark):
    # Made-up coordination pairs: two groups of four accounts acting together,
    # joined by a single light pair.
    group_a = [f"a{i}" for i in range(4)]
    group_b = [f"b{i}" for i in range(4)]
    rows = [(x, y, 5) for g in (group_a, group_b) for x, y in itertools.combinations(g, 2)]
    rows.append(("a0", "b0", 1))
    pairs = spark.createDataFrame(rows, "userId1 string, userId2 string, coCommentCount long")
    got = {r["userId"]: r["communityId"] for r in cm.communities_of_pairs(pairs).collect()}
    assert set(got) == set(group_a) | set(group_b)
    assert len({got[u] for u in group_a}) == 1 and len({got[u] for u in group_b}) == 1
    assert got["a0"] != got["b0"]


def test_community_anomaly_overlap_matches_brute_force(spark):
    # Made-up labels: one account without a score and a community of one.
    assign = [("u1", 0), ("u2", 0), ("u3", 0), ("u4", 1), ("u5", 1), ("u6", 2)]
    scores = [("u1", True), ("u2", False), ("u4", True), ("u5", True), ("u6", False), ("other", True)]
    got = cm.community_anomaly_overlap(
        spark.createDataFrame(assign, "userId string, communityId int"),
        spark.createDataFrame(scores, "userId string, is_anomaly boolean"),
    ).collect()
    label = dict(scores)
    want = {}
    for u, c in assign:
        m, s, a = want.get(c, (0, 0, 0))
        want[c] = (m + 1, s + (u in label), a + bool(label.get(u)))
    assert {r["communityId"]: (r["members"], r["scored"], r["anomalous"]) for r in got} == want
    shares = {r["communityId"]: r["anomalousShare"] for r in got}
    assert shares == {c: a / s for c, (m, s, a) in want.items()}


def test_communities_of_pairs_without_pairs_is_empty(spark):
    pairs = spark.createDataFrame([], "userId1 string, userId2 string, coCommentCount long")
    out = cm.communities_of_pairs(pairs)
    assert out.columns == ["userId", "communityId", "communitySize"]
    assert out.count() == 0
