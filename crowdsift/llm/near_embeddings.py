"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to unit length, so that a cosine of `cosine` or more is a distance of at most
sqrt(2 - 2 * cosine). Each of several tables cuts random Gaussian projections into steps of `WIDTH`;
vectors that agree in every step of a table share a bucket. Only vectors of one bucket are compared,
by their exact cosine in double precision, so every link is right; the number of tables is chosen
such that a pair at the threshold itself is found with probability `RECALL`, and nearer ones more often.

Equal vectors are compared once and counted as often as they occur. A bucket of more than `BLOCK`
vectors is cut into blocks, and pairs of blocks are compared in tasks of their own; only counts and a
spanning set of links leave a task, never all pairs. A pair that shares several buckets is counted in
the first table where it does.

Defined cases: vectors that are null, empty, zero or hold null or non-finite values link with nothing,
nor do vectors of different lengths; rows of equal vectors link with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.llm.components import connected_components
from crowdsift.llm.wordhash import mix
from crowdsift.session import materialize

COSINE = 0.9
WIDTH = 2.0
RECALL = 0.97
BLOCK = 2000
SEED = 20


def collision(distance: float, width: float = WIDTH) -> float:
    """Probability that two points at this distance fall into the same step of one projection."""
    r = width / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan(rows: int, cosine: float = COSINE) -> tuple[int, int]:
    """Projections in a table and number of tables: unrelated (orthogonal) vectors meet in a bucket of
    about `BLOCK` / 10, and a pair at the threshold in at least one table with probability `RECALL`."""
    near, far = collision(math.sqrt(2 - 2 * cosine)), collision(math.sqrt(2))
    projections = max(2, math.ceil(math.log(max(1, rows) / (BLOCK / 10)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - near**projections))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _buckets(batches: Iterator[pa.RecordBatch], projections: int, count: int) -> Iterator[pa.RecordBatch]:
    made: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        sizes = np.asarray(batch["vector"].value_lengths())
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            if size not in made:
                rng = np.random.default_rng(SEED + size)
                made[size] = rng.standard_normal((size, projections * count)), rng.uniform(0, WIDTH, projections * count)
            directions, shifts = made[size]
            unit = _unit(part["vector"].flatten().to_numpy().reshape(-1, size))
            steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
            keys = np.tile(mix(np.arange(count, dtype=np.uint64) + np.uint64(size << 20)), (len(unit), 1))
            for k in range(projections):
                keys = mix(keys + steps[:, k * count : (k + 1) * count])
            offsets = pa.array(np.arange(len(unit) + 1, dtype=np.int32) * count)
            buckets = pa.ListArray.from_arrays(offsets, tables.signed(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, buckets], names=[*part.schema.names, "buckets"])


def _links_of_cell(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """What two blocks of a bucket (or one block with itself) add to each vector: the number of rows it
    is newly found near to, and one link towards the others that it is connected with."""
    low, high, table = group["low"].iloc[0], group["high"].iloc[0], int(group["at"].iloc[0])
    block, copies, keys = group["block"].to_numpy(), group["copies"].to_numpy(), group["key"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    unit, buckets = _unit(np.stack(group["vector"])), np.stack(group["buckets"])[:, :table]
    parent, count = np.arange(len(group)), np.zeros(len(group), np.int64)
    pairs = []
    for start in range(0, len(left), 500):
        part = left[start : start + 500]
        i, j = np.nonzero(unit[part] @ unit[right].T >= cosine)
        a, b = part[i], right[j]
        new = (a < b) if low == high else np.ones(len(a), bool)
        for k in range(table):
            new &= buckets[a, k] != buckets[b, k]
        a, b = a[new], b[new]
        count += np.bincount(a, copies[b], len(group)).astype(np.int64) + np.bincount(b, copies[a], len(group)).astype(np.int64)
        pairs.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
    while True:  # every vector takes the smallest place that its links reach
        old = parent.copy()
        np.minimum.at(parent, a, old[b])
        np.minimum.at(parent, b, old[a])
        parent = parent[parent]
        if (parent == old).all():
            break
    linked = np.flatnonzero(count)
    return pd.DataFrame({"a": keys[linked], "b": keys[parent[linked]], "n": count[linked]})


def link_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", cosine: float = COSINE, block: int = BLOCK
) -> DataFrame:
    """One row per vector: its id, `n_links` (other rows found at this cosine), `component_id` (the
    smallest id that links reach) and `kept` (whether that is its own)."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("vector")))
    distinct = materialize(rows.where("key IS NOT NULL").groupBy("key", "vector").agg(F.count("*").alias("copies")))
    projections, count = plan(distinct.count(), cosine)

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(
        lambda batches: _buckets(batches, projections, count), f"key long, vector {kind}, copies long, buckets array<long>"
    ).select("*", F.posexplode("buckets").alias("at", "bucket"))
    sizes = distinct.select("key", "vector", "copies").mapInArrow(
        lambda batches: _buckets(batches, projections, count), f"key long, vector {kind}, copies long, buckets array<long>"
    ).select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    large = sizes.where(F.col("count") > block).select("bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    cells = (
        placed.join(large, "bucket", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.hash("key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = materialize(
        cells.groupBy("bucket", "low", "high").applyInPandas(lambda g: _links_of_cell(g, cosine), "a long, b long, n long")
    )
    members = connected_components(found.select("a", "b")).withColumnRenamed("node", "key")
    counts = distinct.select("key", "copies").join(found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n")), "key", "left")
    known = counts.join(members, "key", "left").select(
        "key",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component"),
    )
    rows = rows.select("id", "key").join(known, "key", "left")
    first = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    smallest = F.coalesce("first", "id")
    return rows.join(first, "component", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        smallest.alias("component_id"),
        F.coalesce(F.col("id") == smallest, F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all stored embeddings, whatever their labels."""
    return link_vectors(tables.read(spark, folder, "embeddings"))
