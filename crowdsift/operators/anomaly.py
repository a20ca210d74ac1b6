"""Anomaly scoring of users and the reports built on any score table.

A score table has ``userId`` and ``anomaly_score`` (lower = more anomalous).
Labelling takes the ``contamination`` quantile of the scores (linear
interpolation) as the offset; users strictly below it are anomalous.

The isolation forest (Liu, Ting and Zhou, 2008) is fitted without moving the
matrix: a seeded pool of at most ``n_trees * max_samples`` users is drawn by a
hash order, each tree draws its own ``max_samples`` users from the pool, and
each tree is grown in its own task (``applyInPandas`` grouped by tree). The
forest is at most ``n_trees * (2 * max_samples - 1)`` nodes, so broadcasting it
to score every user is bounded whatever the number of users.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.functions.ranking import average_rank, exact_quantiles, hash_order_key, row_positions
from crowdsift.session import materialize

# Functions of this module run inside Python tasks; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649


# ---------------------------------------------------------------------------
# Labels and reports on a score table


def score_offset(scores: DataFrame, contamination: float = 0.1) -> float | None:
    """The ``contamination`` quantile of ``anomaly_score`` (interpolated)."""
    found = exact_quantiles(scores, ["anomaly_score"], [float(contamination)])["anomaly_score"]
    return found and found[0]


def label_scores(scores: DataFrame, contamination: float = 0.1) -> DataFrame:
    """Add ``is_anomaly`` = score below the contamination quantile."""
    offset = score_offset(scores, contamination)
    flag = F.col("anomaly_score") < F.lit(offset) if offset is not None else F.lit(False)
    return scores.withColumn("is_anomaly", flag)


def anomaly_ranking(labelled: DataFrame) -> DataFrame:
    """Rank 1 = most anomalous; tied scores share the average of their positions."""
    ranked = average_rank(labelled.select("userId", "anomaly_score", "is_anomaly"), "anomaly_score", "anomaly_rank")
    return ranked.select("userId", "anomaly_score", "is_anomaly", "anomaly_rank")


def top_anomalies(ranked: DataFrame, n: int = 10) -> DataFrame:
    return ranked.orderBy(F.col("anomaly_rank").asc(), F.col("userId").asc()).limit(int(n))


def casebook(flagged: DataFrame, comments: DataFrame, videos: DataFrame, accounts: DataFrame, channels: DataFrame) -> DataFrame:
    """Every comment of the ``flagged`` users (``userId``, ``anomaly_rank``) with its context and delay, and how
    many comments of the user have the very same text. What has no row elsewhere stays NULL."""
    theirs = comments.join(flagged, "userId")
    copies = theirs.groupBy("userId", "commentText").agg(F.count("*").alias("copies"))
    context = videos.join(channels, "channelId", "left").select(
        "videoId", "channelName", F.col("title").alias("videoTitle"), F.col("publishDate").alias("_published")
    )
    latency = (F.unix_micros("publishDate") - F.unix_micros("_published")) / 6e7
    return (
        theirs.join(copies, ["userId", "commentText"]).join(context, "videoId", "left")
        .join(accounts.select("userId", "username"), "userId", "left")
        .select("commentId", "userId", "username", "anomaly_rank", "channelName", "videoTitle", "publishDate",
                latency.alias("latency_minutes"), "commentText", "copies")
    )


def anomaly_summary(labelled: DataFrame) -> DataFrame:
    """Normal and anomalous counts and the anomalous share in percent."""
    n = F.count(F.lit(1))
    bad = F.count_if(F.col("is_anomaly"))
    return labelled.agg(
        (n - bad).alias("normal_count"),
        bad.alias("anomaly_count"),
        F.try_divide(bad * F.lit(100.0), n).alias("anomaly_pct"),
    )


def anomaly_feature_contrast(labelled: DataFrame, matrix: DataFrame, columns: Sequence[str],
                             n: int = 10) -> DataFrame:
    """Features whose mean differs most between anomalous and normal users.

    One wide aggregate computes both class means of every column; features
    with a NULL mean on either side are left out.
    """
    joined = labelled.select("userId", "is_anomaly").join(matrix, "userId", "inner")
    structs = []
    for c in columns:
        x = F.col(c).cast("double")
        a = F.avg(F.when(F.col("is_anomaly"), x))
        b = F.avg(F.when(~F.col("is_anomaly"), x))
        structs.append(
            F.struct(F.lit(c).alias("feature"), a.alias("anomaly_mean"), b.alias("normal_mean"))
        )
    rows = joined.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))
    return (
        rows.where(F.col("anomaly_mean").isNotNull() & F.col("normal_mean").isNotNull())
        .withColumn("difference", F.abs(F.col("anomaly_mean") - F.col("normal_mean")))
        .orderBy(F.col("difference").desc(), F.col("feature").asc())
        .limit(int(n))
    )


def score_distribution(labelled: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of scores per class over that class's own range.

    Bin k holds [min + (k-1)w, min + kw); the class maximum goes to the last
    bin; a class with a single value puts everything in bin 1. Empty bins are
    listed with 0 users.
    """
    stats = labelled.groupBy("is_anomaly").agg(
        F.min("anomaly_score").alias("_lo"), F.max("anomaly_score").alias("_hi")
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    s = F.col("anomaly_score")
    raw = F.floor((s - F.col("_lo")) / F.col("_w")).cast("int") + 1
    binned = labelled.join(F.broadcast(stats), "is_anomaly").select(
        "is_anomaly",
        F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).alias("bin"),
    )
    counts = binned.groupBy("is_anomaly", "bin").agg(F.count(F.lit(1)).alias("users"))
    grid = stats.select(
        "is_anomaly", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["is_anomaly", "bin"], "left").select(
        "is_anomaly",
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )


def score_quartiles(labelled: DataFrame) -> DataFrame:
    """Box-plot numbers per class: quartiles, 1.5 IQR whiskers and outliers."""
    labelled = materialize(labelled.select("is_anomaly", "anomaly_score"))
    quartiles = []
    for anomalous in (False, True):
        own = labelled.where(F.col("is_anomaly") == anomalous)
        found = exact_quantiles(own, ["anomaly_score"], [0.25, 0.5, 0.75])["anomaly_score"]
        if found:
            quartiles.append((anomalous, *found))
    q = labelled.sparkSession.createDataFrame(quartiles, "is_anomaly boolean, q1 double, median double, q3 double")
    s = F.col("anomaly_score")
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return labelled.join(F.broadcast(q), "is_anomaly").groupBy("is_anomaly", "q1", "median", "q3").agg(
        F.min(F.when(s >= low, s)).alias("whisker_low"),
        F.max(F.when(s <= high, s)).alias("whisker_high"),
        F.count_if((s < low) | (s > high)).alias("outliers"),
        F.count(F.lit(1)).alias("users"),
    )


# ---------------------------------------------------------------------------
# Isolation forest


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, size int, depth int"
)


def _grow_tree(pdf: pd.DataFrame, max_depth: int, seed: int) -> pd.DataFrame:
    """Grow one isolation tree on the rows of ``pdf`` (columns tree, features)."""
    tree = int(pdf["tree"].iloc[0])
    x = np.array(pdf["features"].tolist(), dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(rows)
        rows.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, t, left, right, len(idx), depth)
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])


def isolation_forest_fit(
    vectors: DataFrame,
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    features_col: str = "features",
) -> DataFrame:
    """Node table of ``n_trees`` isolation trees, each grown on up to
    ``max_samples`` users drawn without replacement."""
    n = vectors.count()
    psi = min(int(max_samples), n)
    if psi == 0:
        raise ValueError("no rows to fit the isolation forest on")
    pool_size = min(n, n_trees * psi)
    keyed = vectors.select("userId", features_col, hash_order_key(seed, F.col("userId")).alias("_k"))
    pool = row_positions(keyed, "_k", "userId", "_pos").where(F.col("_pos") <= pool_size)
    draws = pool.select(
        "userId",
        F.col(features_col).alias("features"),
        F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"),
    ).withColumn("_r", F.xxhash64(F.lit(f"{seed}/tree"), F.col("tree"), F.col("userId")))
    w = Window.partitionBy("tree").orderBy("_r", "userId")
    samples = draws.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= psi)
    max_depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    return samples.select("tree", "features").groupBy("tree").applyInPandas(
        lambda pdf: _grow_tree(pdf, max_depth, seed), NODE_SCHEMA
    )


class IsolationForestModel:
    """Fitted trees; scores are ``-s - offset`` as in the usual implementation,
    where s = 2^(-mean path / c(max_samples)); below 0 is anomalous."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        self.nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        self.psi = psi
        self.offset: float | None = None

    @classmethod
    def from_nodes(cls, nodes: DataFrame, psi: int) -> "IsolationForestModel":
        # Bounded by n_trees * (2 * psi - 1) rows.
        return cls(nodes.toPandas(), psi)

    def _arrays(self):
        groups = []
        for _, g in self.nodes.groupby("tree", sort=True):
            groups.append(
                (
                    g["feature"].to_numpy(),
                    g["threshold"].to_numpy(),
                    g["left"].to_numpy(),
                    g["right"].to_numpy(),
                    g["size"].to_numpy(),
                    g["depth"].to_numpy(),
                )
            )
        return groups

    def raw_scores(self, vectors: DataFrame, features_col: str = "features") -> DataFrame:
        """``score_samples`` = -s per user (lower = more anomalous)."""
        trees = self._arrays()
        norm = float(average_path_length(np.array([self.psi]))[0]) or 1.0
        spark = vectors.sparkSession
        shared = spark.sparkContext.broadcast(trees)

        def score(batches):
            forest = shared.value
            for pdf in batches:
                x = np.array(pdf[features_col].tolist(), dtype=float)
                if len(x) == 0:
                    yield pd.DataFrame({"userId": [], "raw_score": []})
                    continue
                total = np.zeros(len(x))
                for feat, thr, left, right, size, depth in forest:
                    node = np.zeros(len(x), dtype=int)
                    active = feat[node] >= 0
                    while active.any():
                        f = feat[node[active]]
                        go_left = x[active, f] < thr[node[active]]
                        node[active] = np.where(go_left, left[node[active]], right[node[active]])
                        active = feat[node] >= 0
                    total += depth[node] + average_path_length(size[node])
                s = np.power(2.0, -(total / len(forest)) / norm)
                yield pd.DataFrame({"userId": pdf["userId"].to_numpy(), "raw_score": -s})

        return vectors.select("userId", features_col).mapInPandas(score, "userId string, raw_score double")

    def fit_offset(self, vectors: DataFrame, contamination: float = 0.1, features_col: str = "features") -> float:
        raw = self.raw_scores(vectors, features_col)
        found = exact_quantiles(raw, ["raw_score"], [float(contamination)])["raw_score"]
        self.offset = found and found[0]
        return self.offset

    def score(self, vectors: DataFrame, features_col: str = "features") -> DataFrame:
        """``userId``, ``anomaly_score`` (below 0 = anomalous) and ``is_anomaly``."""
        if self.offset is None:
            raise ValueError("call fit_offset before score")
        raw = self.raw_scores(vectors, features_col)
        s = F.col("raw_score") - F.lit(self.offset)
        return raw.select("userId", s.alias("anomaly_score"), (s < 0).alias("is_anomaly"))
