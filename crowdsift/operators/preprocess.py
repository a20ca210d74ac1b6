"""Preprocessing of feature columns: drop sparse, impute, log, scale.

Within a feature group the steps run in a fixed order: drop columns that are
too often missing, fill the remaining NULLs, optionally apply ln(1 + x), then
scale. Scaler statistics are therefore taken after imputation.

Fitting needs only a few numbers per column (NULL share, fill value, centre
and scale); each is one aggregate over all columns at once, and only those
numbers reach the driver. Applying fitted state is one projection with
literals, so it runs inside whole-stage code generation.

The scalers follow the usual definitions: standard uses the *population*
deviation, min-max is not clipped, robust uses linearly interpolated
quartiles; a zero spread becomes 1, so a constant column maps to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.functions.ranking import exact_quantiles

IMPUTE_STRATEGIES = ("mean", "median", "most_frequent")
SCALERS = ("standard", "minmax", "robust", "inverse_robust", "weighted_inverse_robust", "none")


def as_double(df: DataFrame, cols: Sequence[str], key: str = "userId") -> DataFrame:
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Sparse columns


def null_fractions(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """NULL share of each column, in one aggregate."""
    if not cols:
        return {}
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    ).first()
    n = row["_n"]
    return {c: (row[f"_null_{i}"] / n if n else 0.0) for i, c in enumerate(cols)}


def drop_sparse_report(df: DataFrame, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """One row per column, in matrix order: ``null_fraction`` and whether it is ``kept``.

    A column is kept when its NULL share is at most ``threshold``.
    """
    n = F.count(F.lit(1))
    rows = [
        F.struct(
            F.lit(i).alias("_pos"),
            F.lit(c).alias("feature"),
            (F.count_if(F.col(c).isNull()).cast("double") / n).alias("null_fraction"),
        )
        for i, c in enumerate(cols)
    ]
    out = df.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))
    return out.select(
        "feature", "null_fraction", (F.col("null_fraction") <= F.lit(float(threshold))).alias("kept")
    )


# ---------------------------------------------------------------------------
# Imputation


def fill_values(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """The per-column statistic used to fill NULLs, over non-NULL values."""
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(f"unknown impute strategy {strategy!r}; use one of {IMPUTE_STRATEGIES}")
    if not cols:
        return {}
    if strategy == "median":
        return {c: q and q[0] for c, q in exact_quantiles(df, list(cols), [0.5]).items()}
    if strategy == "most_frequent":
        tops = {}
        for c in cols:
            counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("double").alias("value")).count()
            top = counts.orderBy(F.desc("count"), "value").first()
            tops[c] = top and top["value"]
        return tops
    row = df.agg(*[F.avg(c).cast("double") for c in cols]).first()
    return dict(zip(cols, row))


def apply_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(fills[c]).cast("double")).alias(c) if c in fills else F.col(c)
            for c in df.columns
        ]
    )


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill NULLs of ``cols`` with their column's mean, interpolated median or
    most frequent value (smallest on ties). A column with no value stays NULL."""
    return apply_fill(df, fill_values(df, cols, strategy))


# ---------------------------------------------------------------------------
# Log transform


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """ln(1 + x) on ``cols`` as doubles; NULL stays NULL and x <= -1 gives NULL."""
    wanted = set(cols)
    return df.select(
        *[F.log1p(F.col(c).cast("double")).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


# ---------------------------------------------------------------------------
# Scaling


@dataclass
class ScaleStats:
    center: float
    scale: float


def _spread(x: float | None) -> float:
    return 1.0 if x is None or x == 0 else float(x)


def scale_stats(df: DataFrame, cols: Sequence[str], method: str) -> dict[str, ScaleStats]:
    """Centre and scale per column for ``standard``, ``minmax`` or ``robust``."""
    if not cols:
        return {}
    quartiles = exact_quantiles(df, list(cols), [0.25, 0.5, 0.75]) if method == "robust" else {}
    aggs: list[Column] = [F.lit(0)]
    for i, c in enumerate(cols):
        x = F.col(c)
        if method == "standard":
            aggs += [F.avg(x).alias(f"_a{i}"), F.stddev_pop(x).alias(f"_b{i}")]
        elif method == "minmax":
            aggs += [F.min(x).cast("double").alias(f"_a{i}"), F.max(x).cast("double").alias(f"_b{i}")]
        elif method != "robust":
            raise ValueError(f"unknown scaling method {method!r}; use one of {SCALERS}")
    row = df.agg(*aggs).first() if aggs[1:] else None
    out: dict[str, ScaleStats] = {}
    for i, c in enumerate(cols):
        if method == "standard":
            out[c] = ScaleStats(row[f"_a{i}"] or 0.0, _spread(row[f"_b{i}"]))
        elif method == "minmax":
            lo, hi = row[f"_a{i}"], row[f"_b{i}"]
            span = None if lo is None or hi is None else hi - lo
            out[c] = ScaleStats(lo or 0.0, _spread(span))
        else:
            q = quartiles[c]
            if q is None:
                out[c] = ScaleStats(0.0, 1.0)
            else:
                out[c] = ScaleStats(q[1], _spread(q[2] - q[0]))
    return out


def apply_scale(df: DataFrame, stats: dict[str, ScaleStats]) -> DataFrame:
    return df.select(
        *[
            ((F.col(c).cast("double") - F.lit(stats[c].center)) / F.lit(stats[c].scale)).alias(c)
            if c in stats
            else F.col(c)
            for c in df.columns
        ]
    )


def scale(df: DataFrame, cols: Sequence[str], method: str) -> DataFrame:
    """Fit a scaler on all rows of ``df`` and apply it."""
    return apply_scale(df, scale_stats(df, cols, method))


def inverse_value(mean: Column, epsilon: float = 1e-6) -> Column:
    """1 / (x + epsilon): small values become large."""
    return F.try_divide(F.lit(1.0), mean.cast("double") + F.lit(epsilon))


def weighted_inverse_value(
    mean: Column, weight: Column, epsilon: float = 1e-6, log_weight: bool = True
) -> Column:
    """w / (x + epsilon) with w = ln(1 + weight) or the raw weight."""
    w = F.log1p(weight.cast("double")) if log_weight else weight.cast("double")
    return F.try_divide(w, mean.cast("double") + F.lit(epsilon))


# ---------------------------------------------------------------------------
# Per-group fit and transform


@dataclass
class GroupSpec:
    """Preprocessing of one feature group.

    ``scaling_method`` is one of ``SCALERS``; the inverse scalers read their
    columns from ``inverse_column`` (and ``weight_column``) and produce one
    output column named ``output_column``.
    """

    name: str
    columns: list[str]
    drop_if_null_pct: float | None = None
    impute_strategy: str | None = None
    log_transform: bool = False
    scaling_method: str | None = None
    epsilon: float = 1e-6
    inverse_column: str | None = None
    weight_column: str | None = None
    log_weight: bool = True
    output_column: str | None = None


@dataclass
class FittedGroup:
    spec: GroupSpec
    kept: list[str]
    fills: dict[str, float | None] = field(default_factory=dict)
    stats: dict[str, ScaleStats] = field(default_factory=dict)
    derived: str | None = None


class FeatureGroupPreprocessor(Estimator):
    """Fits per-group preprocessing on a feature matrix keyed by ``userId``.

    A column produced by several groups belongs to the first group that lists
    it. ``fit`` runs three aggregate passes over all groups together (NULL
    shares, fill values, scale statistics); the fitted model applies them with
    one projection.
    """

    def __init__(self, groups: Sequence[GroupSpec], key: str = "userId"):
        super().__init__()
        self.groups = list(groups)
        self.key = key
        for g in self.groups:
            if g.scaling_method is not None and g.scaling_method not in SCALERS:
                raise ValueError(f"unknown scaling method {g.scaling_method!r}")
            if g.impute_strategy is not None and g.impute_strategy not in IMPUTE_STRATEGIES:
                raise ValueError(f"unknown impute strategy {g.impute_strategy!r}")

    def _owned(self, available: Sequence[str]) -> list[list[str]]:
        seen: set[str] = set()
        owned = []
        for g in self.groups:
            cols = [c for c in g.columns if c in available and c not in seen and c != self.key]
            seen.update(cols)
            owned.append(cols)
        return owned

    def _fit(self, df: DataFrame) -> "FeatureGroupModel":
        owned = self._owned(df.columns)
        all_cols = [c for cols in owned for c in cols]
        x = df.select(self.key, *[F.col(c).cast("double").alias(c) for c in all_cols])
        nulls = null_fractions(x, all_cols)
        fitted: list[FittedGroup] = []
        for g, cols in zip(self.groups, owned):
            keep = cols
            if g.drop_if_null_pct is not None:
                keep = [c for c in cols if nulls[c] <= g.drop_if_null_pct]
            fitted.append(FittedGroup(g, keep))
        # Pass 2: fill values for every group that imputes, in one aggregate per strategy.
        by_strategy: dict[str, list[str]] = {}
        for fg in fitted:
            if fg.spec.impute_strategy:
                by_strategy.setdefault(fg.spec.impute_strategy, []).extend(fg.kept)
        for strategy, cols in by_strategy.items():
            values = fill_values(x, cols, strategy)
            for fg in fitted:
                if fg.spec.impute_strategy == strategy:
                    fg.fills = {c: values[c] for c in fg.kept}
        # Pass 3: scale statistics over the imputed, log-transformed values.
        staged = self._stage(x, fitted)
        by_method: dict[str, list[str]] = {}
        for fg in fitted:
            m = fg.spec.scaling_method
            if m in ("standard", "minmax", "robust"):
                by_method.setdefault(m, []).extend(fg.kept)
            elif m in ("inverse_robust", "weighted_inverse_robust") and fg.derived:
                by_method.setdefault("robust", []).append(fg.derived)
        for method, cols in by_method.items():
            stats = scale_stats(staged, cols, method)
            for fg in fitted:
                m = fg.spec.scaling_method
                if m == method:
                    fg.stats = {c: stats[c] for c in fg.kept}
                elif method == "robust" and fg.derived in stats:
                    fg.stats = {fg.derived: stats[fg.derived]}
        return FeatureGroupModel(fitted, self.key)

    def _stage(self, x: DataFrame, fitted: list[FittedGroup]) -> DataFrame:
        """Matrix after drop, impute and log, with derived inverse columns added."""
        cols: list[Column] = [F.col(self.key)]
        for fg in fitted:
            g = fg.spec
            exprs = {}
            for c in fg.kept:
                e = F.col(c)
                if c in fg.fills:
                    e = F.coalesce(e, F.lit(fg.fills[c]).cast("double"))
                if g.log_transform:
                    e = F.log1p(e)
                exprs[c] = e
            if g.scaling_method in ("inverse_robust", "weighted_inverse_robust"):
                src = g.inverse_column or (fg.kept[0] if fg.kept else None)
                if src in exprs:
                    name = g.output_column or (
                        "inverse_latency" if g.scaling_method == "inverse_robust" else "weighted_inverse_latency"
                    )
                    if g.scaling_method == "inverse_robust":
                        val = inverse_value(exprs[src], g.epsilon)
                    else:
                        wcol = g.weight_column
                        if wcol not in exprs:
                            raise ValueError(f"group {g.name}: weight column {wcol!r} is not available")
                        val = weighted_inverse_value(exprs[src], exprs[wcol], g.epsilon, g.log_weight)
                    fg.derived = name
                    cols.append(val.alias(name))
                    continue
            cols += [e.alias(c) for c, e in exprs.items()]
        return x.select(*cols)


class FeatureGroupModel(Model):
    """Fitted per-group state; ``transform`` applies it to any users' rows."""

    def __init__(self, groups: list[FittedGroup], key: str = "userId"):
        super().__init__()
        self.groups = groups
        self.key = key

    @property
    def output_columns(self) -> list[str]:
        out = []
        for fg in self.groups:
            out += [fg.derived] if fg.derived else list(fg.kept)
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        needed = [c for fg in self.groups for c in fg.kept]
        missing = [c for c in needed if c not in df.columns]
        if missing:
            raise ValueError(f"columns missing from input: {missing}")
        x = df.select(self.key, *[F.col(c).cast("double").alias(c) for c in needed])
        cols: list[Column] = [F.col(self.key)]
        for fg in self.groups:
            g = fg.spec
            exprs = {}
            for c in fg.kept:
                e = F.col(c)
                if c in fg.fills:
                    e = F.coalesce(e, F.lit(fg.fills[c]).cast("double"))
                if g.log_transform:
                    e = F.log1p(e)
                exprs[c] = e
            if fg.derived:
                src = g.inverse_column or fg.kept[0]
                if g.scaling_method == "inverse_robust":
                    val = inverse_value(exprs[src], g.epsilon)
                else:
                    val = weighted_inverse_value(exprs[src], exprs[g.weight_column], g.epsilon, g.log_weight)
                st = fg.stats.get(fg.derived)
                if st:
                    val = (val - F.lit(st.center)) / F.lit(st.scale)
                cols.append(val.alias(fg.derived))
                continue
            for c, e in exprs.items():
                st = fg.stats.get(c)
                if st:
                    e = (e - F.lit(st.center)) / F.lit(st.scale)
                cols.append(e.alias(c))
        return x.select(*cols)
