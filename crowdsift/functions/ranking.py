"""Exact global ranks without funnelling all rows through one task.

An unpartitioned window sorts everything in a single task. Instead, rows are
split into value ranges (boundaries from approximate quantiles, or from the
bit pattern of a uniform hash), ranked within each range by a partitioned
window, and shifted by the number of rows in all lower ranges. Only one
count per range reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.session import materialize

ROWS_PER_RANGE = 2_000_000


def _range_count(n: int, rows_per_range: int) -> int:
    return max(1, min(4096, math.ceil(n / rows_per_range)))


def _bucket_from_boundaries(value: Column, boundaries: list[float]) -> Column:
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in boundaries])
    return F.size(F.filter(arr, lambda b: b < value))


def _offsets(df: DataFrame, bucket_col: str, weight: Column) -> dict[int, int]:
    rows = df.groupBy(bucket_col).agg(F.sum(weight).alias("w")).collect()
    counts = {int(r[0]): int(r[1]) for r in rows}
    out, running = {}, 0
    for b in sorted(counts):
        out[b] = running
        running += counts[b]
    return out


def _offset_column(bucket: Column, offsets: dict[int, int]) -> Column:
    expr = F.lit(0).cast("bigint")
    if not offsets:
        return expr
    keys = sorted(offsets)
    m = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(offsets[k]).cast("bigint"))])
    return F.coalesce(m[bucket], expr)


def average_rank(df: DataFrame, value_col: str, out_col: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out_col``: the 1-based ascending rank of ``value_col``, tied values
    sharing the average of their positions (so a rank may end in .5).

    Ties are first collapsed to one row per distinct value with its count, so
    a value held by a third of all rows is one row in the ranking step; the
    ranks are then joined back by value.
    """
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    n_values = values.count()
    ranges = _range_count(n_values, rows_per_range)
    boundaries: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        q = values.agg(F.percentile_approx(value_col, probs, 10000)).first()[0]
        boundaries = sorted(set(float(x) for x in q))
    bucket = _bucket_from_boundaries(F.col(value_col), boundaries)
    values = values.withColumn("_bucket", bucket)
    offsets = _offsets(values, "_bucket", F.col("_cnt"))
    w = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_cnt").over(w), F.lit(0))
    ranked = values.select(
        value_col,
        (
            _offset_column(F.col("_bucket"), offsets).cast("double")
            + before.cast("double")
            + (F.col("_cnt").cast("double") + F.lit(1.0)) / F.lit(2.0)
        ).alias(out_col),
    )
    return df.join(ranked, value_col, "left")


def hash_order_key(seed: int | str, key: Column) -> Column:
    """A seeded, uniformly spread 64-bit sort key for random order."""
    return F.xxhash64(F.lit(str(seed)), key)


def row_positions(
    df: DataFrame, order_key: str, tie_key: str, out_col: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row ordered by a uniform 64-bit
    hash ``order_key`` then ``tie_key``.

    Ranges are the top bits of the hash, so no quantiles are needed; every row
    gets a distinct position.
    """
    n = df.count()
    ranges = _range_count(n, rows_per_range)
    bits = max(0, math.ceil(math.log2(ranges))) if ranges > 1 else 0
    if bits == 0:
        bucket = F.lit(0)
    else:
        bucket = F.shiftright(F.col(order_key), 64 - bits) + F.lit(1 << (bits - 1))
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    offsets = _offsets(tagged, "_bucket", F.lit(1))
    w = Window.partitionBy("_bucket").orderBy(order_key, tie_key)
    return tagged.withColumn(
        out_col, _offset_column(F.col("_bucket"), offsets) + F.row_number().over(w)
    ).drop("_bucket")


def sorted_positions(df: DataFrame, order_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 0-based position of each row in ascending ``order_col``
    (which must be unique), for any sortable type.

    Rows are range-partitioned by value (Spark samples the boundaries), each
    range is numbered by a window partitioned by range, and ranges are
    shifted by the row counts of the ranges before them.
    """
    n_parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # The range of each row is stored once, so later passes cannot re-sample
    # different boundaries.
    ranged = materialize(df.repartitionByRange(n_parts, order_col).withColumn("_range", F.spark_partition_id()))
    counts = {int(r[0]): int(r[1]) for r in ranged.groupBy("_range").count().collect()}
    offsets, running = {}, 0
    for b in sorted(counts):
        offsets[b] = running
        running += counts[b]
    w = Window.partitionBy("_range").orderBy(order_col)
    return ranged.withColumn(
        out_col, _offset_column(F.col("_range"), offsets) + F.row_number().over(w) - 1
    ).drop("_range")


def exact_quantiles(
    df: DataFrame, columns: list[str], shares: list[float], most: int = 100_000
) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles of numeric columns, None for a column without values.

    Spark's exact percentile holds every distinct value in one task, so it only
    sees ranges of at most ``most`` values. For each quantile of a longer column,
    approximate quantiles bracket the wanted position, the rows below the bracket
    are counted, and the bracket is narrowed until it is short enough or holds a
    single value, however often that occurs. Each pass narrows the brackets of all columns and shares.
    """
    if not columns:
        return {}
    names = [f"_v{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])
    counts = dict(zip(names, values.agg(*[F.count(n) for n in names]).first()))
    wanted = [_Bracket(n, share * (rows - 1), rows) for n, rows in counts.items() if rows for share in shares]
    while any(b.inside > most and not b.single for b in wanted):
        _narrow(values, [b for b in wanted if b.inside > most and not b.single])
    found = iter(values.agg(*[x for b in wanted for x in b.result()]).first() if wanted else ())
    result = {n: [b.value(next(found), next(found)) for b in wanted if b.name == n] or None for n in names}
    return {c: result[n] for c, n in zip(columns, names)}


@dataclass
class _Bracket:
    """A range of a column's values that holds a wanted position, counted from 0 over the whole column."""

    name: str
    position: float
    inside: int
    below: int = 0
    low: float | None = None
    high: float | None = None

    @property
    def single(self) -> bool:
        return self.low is not None and self.low == self.high

    def held(self) -> Column:
        """The column's values within the range, else NULL."""
        x = F.col(self.name)
        return x if self.low is None else F.when((x >= self.low) & (x <= self.high), x)

    def choose(self, under: int, at_low: int, between: int, at_high: int) -> None:
        """Keep the lower end, the values between the ends or the upper end, whichever holds the position."""
        low, high = self.low, self.high
        for self.below, self.inside, self.low, self.high in (
            (under, at_low, low, low),
            (under + at_low, between, math.nextafter(low, math.inf), math.nextafter(high, -math.inf)),
            (under + at_low + between, at_high, high, high),
        ):
            if self.position < self.below + self.inside:
                break

    def result(self) -> tuple[Column, Column]:
        """The value at the position, or the range's last one before it, and the next value above the range."""
        last = self.inside - 1
        share = min(1.0, (self.position - self.below) / last) if last else 0.0
        at = F.lit(self.low) if self.single else F.percentile(self.held(), F.lit(share))
        above = F.lit(None).cast("double") if self.low is None else F.min(F.when(F.col(self.name) > self.high, F.col(self.name)))
        return at, above

    def value(self, at: float, above: float | None) -> float:
        beyond = self.position - (self.below + self.inside - 1)
        return at + beyond * (above - at) if beyond > 0 and above is not None else at


def _narrow(values: DataFrame, brackets: list[_Bracket]) -> None:
    """Narrow each bracket to about 0.2 % of its rows, in two passes for all of them."""
    ends = []
    for b in brackets:
        near = [min(1.0, max(0.0, (b.position - b.below) / b.inside + step)) for step in (-0.001, 0.001 + 1 / b.inside)]
        # The approximation may miss the very ends.
        low = F.min(b.held()) if near[0] == 0 else F.percentile_approx(b.held(), near[0], 10_000)
        high = F.max(b.held()) if near[1] == 1 else F.percentile_approx(b.held(), near[1], 10_000)
        ends += [low, high]
    ends = iter(values.agg(*ends).first())
    counts = []
    for b in brackets:
        x, b.low, b.high = F.col(b.name), next(ends), next(ends)
        counts += [F.count_if(x < b.low), F.count_if(x == b.low), F.count_if((x > b.low) & (x < b.high)), F.count_if(x == b.high)]
    counts = iter(values.agg(*counts).first())
    for b in brackets:
        b.choose(*(next(counts) for _ in range(4)))
