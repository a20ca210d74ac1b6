"""Shards that follow a Hilbert curve through several metadata columns.

Each column is quantised to 2 ** `BITS` levels that hold about equally many rows, the levels are the
coordinates of a point, and rows are sorted by the point's place on a Hilbert curve. Places that are
near on the curve are near in every column, so each shard covers a small range of all of them, and a
reader that filters by any one can skip most files by their minimum and maximum.

Runs of the sorted rows become shards whose row counts differ by at most one. Everything is expressed
with DataFrame functions, and texts are not shuffled.

Defined cases: nulls take the lowest level of their column; rows on one point of the curve are ordered
by their text's CRC-32 and id, so equal texts stay together; with fewer rows than shards, some shards
stay empty; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.functions.ranking import ROWS_PER_RANGE, sorted_positions
from crowdsift.llm import tables

BITS = 5
SHARDS = 8


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the column's own order; of strings, the first seven bytes count."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.substring(F.rpad(F.hex(F.encode(F.col(name), "UTF-8")), 14, "0"), 1, 14)
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def with_levels(df: DataFrame, columns: list[str], out: str, bits: int = BITS) -> DataFrame:
    """Add an array with the level of each column, from boundaries at equal shares of the rows."""
    numbers = df.withColumns({f"_n{i}": _number(df, c) for i, c in enumerate(columns)})
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = numbers.agg(*[F.percentile_approx(f"_n{i}", shares) for i in range(len(columns))]).first()
    level = [
        reduce(Column.__add__, [(F.col(f"_n{i}") > b).cast("long") for b in sorted(set(cut or []))], F.lit(0).cast("long"))
        for i, cut in enumerate(cuts)
    ]
    array = F.array(*[F.coalesce(x, F.lit(0).cast("long")) for x in level])
    return numbers.withColumn(out, array).drop(*[f"_n{i}" for i in range(len(columns))])


def with_curve_place(df: DataFrame, point: str, dimensions: int, out: str, bits: int = BITS) -> DataFrame:
    """Add the place on the Hilbert curve of `point`, an array of coordinates below 2 ** `bits`.

    The coordinates are first turned into those of the curve's own frame, from the highest bit down: a
    set bit mirrors the first coordinate's lower bits, a clear one exchanges them with its own. A Gray
    code over the coordinates then gives the bits of the place.
    """
    steps = [F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(dimensions)]

    def turn(x: Column, step: Column) -> Column:
        own, low = F.get(x, step["i"]), step["bit"] - 1
        mirrored = own.bitwiseAND(step["bit"]) != 0
        exchange = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, k: F.when(mirrored & (k == 0), v.bitwiseXOR(low))
            .when(~mirrored & ((k == 0) | (k == step["i"])), v.bitwiseXOR(exchange))
            .otherwise(v),
        )

    turned = df.withColumn("_x", F.aggregate(F.array(*steps), F.col(point), turn) if steps else F.col(point))
    for i in range(dimensions):
        own = F.get("_x", F.lit(i))
        turned = turned.withColumn(f"_g{i}", own if i == 0 else own.bitwiseXOR(F.col(f"_g{i - 1}")))
    last = F.col(f"_g{dimensions - 1}")
    flips = [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)) for b in range(1, bits)]
    turned = turned.withColumn("_t", reduce(Column.bitwiseXOR, flips, F.lit(0)).cast("long"))
    place = F.lit(0).cast("long")
    for b in range(bits - 1, -1, -1):
        for i in range(dimensions):
            place = place * 2 + F.shiftright(F.col(f"_g{i}").bitwiseXOR(F.col("_t")), b).bitwiseAND(F.lit(1))
    return turned.withColumn(out, place).drop("_x", "_t", *[f"_g{i}" for i in range(dimensions)])


def assign_shards(df: DataFrame, columns: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add `place` (on the curve through `columns`), `shard` and `slot` (from 0 within the shard)."""
    placed = with_curve_place(with_levels(df, columns, "_point", bits), "_point", len(columns), "place", bits)
    rows = df.count()
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_RANGE))
    ordered = placed.drop("_point").withColumn("_order", F.struct("place", *ties))
    numbered = sorted_positions(ordered, "_order", "_at", ranges).drop("_order")
    shard = F.floor(F.col("_at") * shards / F.lit(max(1, rows))).cast("int")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard).withColumn("slot", F.col("_at") - first).drop("_at")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, from a curve through source, language and text size."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        "lang",
    )
    return assign_shards(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "place",
    )
