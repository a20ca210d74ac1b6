"""The per-user feature matrix: registry, join, profile and column checks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.functions.ranking import exact_quantiles, hash_order_key, row_positions
from crowdsift.operators import features as fe
from crowdsift.operators import graph
from crowdsift.operators import graph_features as gf


@dataclass(frozen=True)
class FeatureDef:
    """A named user feature: what it reads and its default parameters."""

    name: str
    fn: Callable[..., DataFrame]
    reads: tuple[str, ...]
    defaults: dict
    description: str
    keyed_by_user: bool = True

    def compute(self, tables: dict[str, DataFrame], **params) -> DataFrame:
        args = [tables[t] for t in self.reads]
        merged = {**self.defaults, **params}
        return self.fn(*args, **merged)


# Matrix order of the per-user features; "comments" means current comments.
FEATURES: dict[str, FeatureDef] = {
    d.name: d
    for d in [
        FeatureDef("comment_count", fe.comment_count, ("comments",), {"min_comments": None},
                   "Comments per user"),
        FeatureDef("reply_ratio", fe.reply_ratio, ("comments",), {"min_comments": None},
                   "Replies, top-level comments and replies per top-level comment"),
        FeatureDef("creation_dates", fe.creation_dates, ("comments", "accounts"), {},
                   "Account creation time of commenting accounts"),
        FeatureDef("comment_latency", fe.comment_latency, ("comments", "videos"),
                   {"min_comments": 2, "stats": None}, "Delay after publication in minutes"),
        FeatureDef("comment_latency_variance_score", fe.comment_latency_variance_score,
                   ("comments", "videos"), {"min_comments": 2, "eps": 0.1},
                   "Many comments at a near-constant delay"),
        FeatureDef("channel_diversity", fe.channel_diversity, ("comments", "videos"),
                   {"min_comments": 2}, "Distinct channels commented on"),
        FeatureDef("text_length_stats", fe.text_length_stats, ("comments",), {"min_comments": 2},
                   "Mean and spread of comment length"),
        FeatureDef("text_repetition_stats", fe.text_repetition_stats, ("comments",),
                   {"min_comments": 2}, "Repeats of the very same text"),
        FeatureDef("comment_hour_stats", fe.comment_hour_stats, ("comments",), {"min_comments": 2},
                   "Circular mean hour and deviance from it"),
    ]
}

DEFAULT_ORDER = tuple(FEATURES)

# Features that take a graph job each, so they are asked for by name only.
GRAPH_FEATURES: dict[str, FeatureDef] = {
    d.name: d
    for d in [
        FeatureDef("communities", gf.communities, ("comments",),
                   {"sample_size": None, "resolution": 1.0, "seed": 42}, "Community on the shared-video graph"),
        FeatureDef("pagerank", gf.pagerank, ("comments",),
                   {"sample_size": None, "alpha": 0.85, "seed": 42}, "PageRank on the shared-video graph"),
        FeatureDef("co_commenters", gf.co_commenters, ("comments",),
                   {"window_minutes": 60, "min_videos": 3}, "Others who repeatedly comment at the same time"),
        FeatureDef("temporal_co_commenting", graph.temporal_co_commenting, ("comments",),
                   {"window_minutes": 60, "min_videos": 3}, "Pairs who repeatedly comment at the same time",
                   keyed_by_user=False),
    ]
}

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, key: str = "userId") -> list[str]:
    return [f.name for f in df.schema.fields if f.name != key and is_numeric(f.dataType)]


def join_features(frames: Sequence[DataFrame], key: str = "userId") -> DataFrame:
    """Full outer join of per-user tables on ``key``; on a name clash the
    leftmost table's column wins and values are never coalesced.

    Implemented as one union and one aggregation by key rather than a chain
    of outer joins: each input holds at most one row per key, so each output
    column takes the single non-NULL value its own table supplied. That is a
    single shuffle however many features are joined.
    """
    seen: set[str] = {key}
    parts: list[tuple[DataFrame, list[str]]] = []
    types = {}
    for df in frames:
        schema = df.schema
        cols = [f.name for f in schema.fields if f.name not in seen]
        seen.update(cols)
        parts.append((df, cols))
        for f in schema.fields:
            if f.name in cols:
                types[f.name] = f.dataType
    order = [c for _, cols in parts for c in cols]
    tagged = []
    for df, cols in parts:
        sel = [F.col(key)]
        for c in order:
            sel.append(F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c))
        tagged.append(df.select(*sel))
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    return union.groupBy(key).agg(*[F.max(c).alias(c) for c in order])


def feature_join(
    tables: dict[str, DataFrame],
    names: Sequence[str] = DEFAULT_ORDER,
    key: str = "userId",
    **params,
) -> DataFrame:
    """Compute the named features (the same ``params`` for each) and join them."""
    frames = []
    for n in names:
        d = FEATURES.get(n) or GRAPH_FEATURES.get(n)
        if d is None:
            raise ValueError(f"unknown feature {n!r}")
        if not d.keyed_by_user:
            raise ValueError(f"feature {n!r} is not keyed by {key} and cannot be joined")
        accepted = {k: v for k, v in params.items() if k in d.defaults}
        frames.append(d.compute(tables, **accepted))
    return join_features(frames, key)


# ---------------------------------------------------------------------------
# Column reports


def _profile_struct(c: str, dt: T.DataType, n: Column, median: float | None) -> Column:
    x = F.col(c).cast("double") if is_numeric(dt) else None
    nulls = F.count_if(F.col(c).isNull())

    def num(agg):
        return agg if x is not None else F.lit(None).cast("double")

    return F.struct(
        F.lit(c).alias("feature"),
        F.lit(dt.simpleString()).alias("dtype"),
        n.alias("count"),
        nulls.alias("null_count"),
        F.format_string("%.2f%%", F.try_divide(nulls * F.lit(100.0), n)).alias("null_pct"),
        num(F.avg(x) if x is not None else None).alias("mean"),
        num(F.stddev_samp(x) if x is not None else None).alias("std"),
        num(F.min(x) if x is not None else None).alias("min"),
        num(F.max(x) if x is not None else None).alias("max"),
        F.lit(median).cast("double").alias("median"),
    )


def feature_profile(matrix: DataFrame, key: str = "userId") -> DataFrame:
    """One row per column: type, count (NULLs included), NULLs and, for numeric
    columns, mean, sample std, min, max and interpolated median.

    All columns but the medians are profiled in a single aggregate.
    """
    n = F.count(F.lit(1))
    fields = [f for f in matrix.schema.fields if f.name != key]
    medians = exact_quantiles(matrix, [f.name for f in fields if is_numeric(f.dataType)], [0.5])
    structs = [_profile_struct(f.name, f.dataType, n, (medians.get(f.name) or [None])[0]) for f in fields]
    return matrix.agg(F.array(*structs).alias("_p")).select(F.inline("_p"))


def feature_importance(matrix: DataFrame, target: DataFrame | None = None, key: str = "userId",
                       target_col: str = "target") -> DataFrame:
    """Per numeric column: mean, sample std, min, max and NULL count, and with a
    target keyed by ``key`` the Pearson correlation over complete pairs (NULL
    when either side is constant)."""
    cols = numeric_columns(matrix, key)
    src = matrix
    if target is not None:
        src = matrix.join(target.select(key, F.col(target_col).cast("double").alias("_t")), key, "left")
    structs = []
    for c in cols:
        x = F.col(c).cast("double")
        fields = [
            F.lit(c).alias("feature"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.count_if(x.isNull()).alias("null_count"),
        ]
        if target is not None:
            both = x.isNotNull() & F.col("_t").isNotNull()
            xp, tp = F.when(both, x), F.when(both, F.col("_t"))
            corr = F.try_divide(F.covar_samp(xp, tp), F.stddev_samp(xp) * F.stddev_samp(tp))
            fields.append(F.when(F.stddev_samp(xp) > 0, corr).alias("correlation_with_target"))
        structs.append(F.struct(*fields))
    return src.agg(F.array(*structs).alias("_s")).select(F.inline("_s"))


def drop_constant_report(matrix: DataFrame, key: str = "userId") -> DataFrame:
    """Per numeric column: ``constant`` when its non-NULL values are all equal
    (exact min = max) or it has none."""
    cols = numeric_columns(matrix, key)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.coalesce(F.min(c) == F.max(c), F.lit(True)).alias("constant"),
        )
        for c in cols
    ]
    return matrix.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))


def embedding_input(matrix: DataFrame, key: str = "userId") -> DataFrame:
    """Numeric feature vector per user, NULLs filled with the column median
    (0 when a column has no value). Non-numeric columns are set aside."""
    from crowdsift.operators.preprocess import fill_values

    cols = numeric_columns(matrix, key)
    fills = fill_values(matrix, cols, "median")
    vec = F.array(
        *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c] if fills[c] is not None else 0.0)) for c in cols]
    )
    return matrix.select(key, vec.alias("features"))


# ---------------------------------------------------------------------------
# User selection and splitting


def user_selection(
    comments: DataFrame,
    user_ids: Sequence[str] | None = None,
    sample_size: int | None = None,
    min_comments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Users a matrix is fitted on: listed ids that commented; else exactly
    ``min(sample_size, eligible)`` users drawn uniformly (seeded) from those
    with at least ``min_comments`` comments; else every commenter."""
    spark = comments.sparkSession
    commenters = comments.select("userId").distinct()
    if user_ids is not None:
        listed = spark.createDataFrame([(u,) for u in dict.fromkeys(user_ids)], "userId string")
        return listed.join(commenters, "userId", "left_semi")
    if sample_size is not None:
        eligible = fe.comment_count(comments).where(F.col("comment_count") >= int(min_comments))
        keyed = eligible.select("userId", hash_order_key(seed, F.col("userId")).alias("_k"))
        ranked = row_positions(keyed, "_k", "userId", "_pos")
        return ranked.where(F.col("_pos") <= int(sample_size)).select("userId")
    return commenters


def train_test_split(users: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "userId") -> DataFrame:
    """Assign exactly ceil(test_size * n) users to ``test`` and the rest to
    ``train``, by a seeded random order that is the same for the same input."""
    n = users.count()
    n_test = math.ceil(test_size * n)
    keyed = users.select(key, hash_order_key(seed, F.col(key)).alias("_k"))
    ranked = row_positions(keyed, "_k", key, "_pos")
    return ranked.select(key, F.when(F.col("_pos") <= n_test, "test").otherwise("train").alias("split"))
