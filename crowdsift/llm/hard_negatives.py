"""Hard negatives: for an anchor and a similar row of its label, the most similar rows of other labels whose
score stays clearly below.

A score is the inner product of two vectors of whole numbers. Both searches, for the positives and for the
negatives, are exact and prune like this (LEMP):

* Rows are sorted by length and cut into buckets. A bucket whose longest vector can't reach an anchor's
  lowest useful score is skipped, and so are all after it.
* Each bucket keeps a sorted list for every coordinate of its vectors, scaled to length one. The lowest
  useful score bounds the angle to the anchor, and with it the range in which each coordinate of a useful
  row lies. The rows in range for the `FOCUS` coordinates where the anchor is largest are the candidates.
* Only candidates are scored. The lowest useful score rises as better rows are found.

Anchors and rows are cut into blocks by a hash of their id, and each pair of blocks is searched in a task of
its own, so memory is bounded and no label or group of copies makes a task larger. A task returns at most
the wanted number of rows for an anchor.

Defined cases: rows with a null label, a null vector, or null or non-finite components take no part; only
vectors of equal size are compared; of rows that repeat an id, the one of the smallest label and vector
counts; components are held within 2 ** 28 so that scores are exact; a score that is equal goes to the
smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crowdsift.session import materialize

POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = 50, 95
STEPS = 256
FOCUS = 4
BUCKET = 1000
ANCHOR_BLOCK, ROW_BLOCK = 5000, 10_000


def whole_vectors(rows: DataFrame, id_column: str, label: str, vector: str) -> DataFrame:
    """`id`, `label` and `vector` of the rows that take part, each component x as floor(`STEPS` * x)."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    most = float(1 << 28)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(most)), F.lit(-most))))
    rows = rows.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & usable)
    rows = rows.select(F.col(id_column).alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("size"))


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows: doubles while these hold every score exactly, else integers."""
    whole = vectors.combine_chunks().flatten().to_numpy().reshape(-1, size)
    largest = float(np.abs(whole).max(initial=0))
    return whole.astype(np.float64) if largest * largest * size < 2**53 else whole


class Bucket:
    """Some rows of similar length, with a sorted list of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths.max())
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = self.unit.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, least_cosine: float) -> np.ndarray | slice:
        """The rows whose focus coordinates may belong to a vector of at least this cosine."""
        if least_cosine <= 0:
            return slice(None)
        angle = math.acos(min(1.0, least_cosine))
        ranges = []
        for f in focus.tolist():
            own = math.acos(max(-1.0, min(1.0, unit[f])))
            low, high = math.cos(min(math.pi, own + angle)) - 1e-9, math.cos(max(0.0, own - angle)) + 1e-9
            begin, end = np.searchsorted(self.sorted[:, f], (low, high))
            ranges.append((end - begin, f, begin, end, low, high))
        count, f, begin, end, _, _ = min(ranges)
        if 2 * count > len(self.ids):  # scoring all is cheaper than sifting most of them
            return slice(None)
        found = self.order[begin:end, f]
        for _, f, _, _, low, high in sorted(ranges)[1:]:
            value = self.unit[found, f]
            found = found[(value >= low) & (value <= high)]
        return found


class Rows:
    """A block of rows, as buckets of falling length."""

    def __init__(self, table: pa.Table, size: int):
        vectors = _matrix(table["vector"], size)
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        parts = [order[i : i + BUCKET] for i in range(0, len(order), BUCKET)]
        self.buckets = [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]

    def search(self, anchor: np.ndarray, least: Callable[[], float]) -> Iterator[tuple[Bucket, np.ndarray, np.ndarray]]:
        """Bucket by bucket, the places and scores of rows that may score `least()` or more."""
        length = math.sqrt(float((anchor.astype(np.float64) ** 2).sum()))
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for bucket in self.buckets:
            wanted, reach = least(), length * bucket.longest
            if wanted > reach * (1 + 1e-9):
                return
            found = bucket.candidates(unit, focus, wanted / reach - 1e-9 if reach else 0.0)
            scores = bucket.vectors[found] @ anchor.astype(bucket.vectors.dtype)
            yield bucket, np.arange(len(bucket.ids))[found], scores.astype(np.int64)


class Best:
    """The first `k` rows by falling score, then id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """The lowest score that can still enter."""
        return float(self.scores[-1]) if len(self.ids) == self.k else -math.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
            first = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[first], scores[first]


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best rows of each anchor's own label in one block."""
    found = []
    if len(anchors) and len(rows):
        size = anchors["size"][0].as_py()
        block = Rows(rows, size)
        for own, label, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], size)):
            best = Best(k)
            for bucket, at, scores in block.search(anchor, best.least):
                fits = (scores >= best.least()) & (bucket.labels[at] == label) & (bucket.ids[at] != own)
                best.add(bucket.ids[at][fits], scores[fits])
            found += [(own, i, s) for i, s in zip(best.ids.tolist(), best.scores.tolist())]
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best rows of other labels within the score range of each anchor's positives, in one block."""
    found = []
    if len(anchors) and len(rows):
        size = anchors["size"][0].as_py()
        block = Rows(rows, size)
        columns = (anchors[c].to_pylist() for c in ("id", "label", "scores"))
        for own, label, wanted, anchor in zip(*columns, _matrix(anchors["vector"], size)):
            ranges = {s: (-(-LOWEST * s // 100), HIGHEST * s // 100, Best(k)) for s in wanted}
            least = lambda: min(max(low, best.least()) for low, _, best in ranges.values())
            for bucket, at, scores in block.search(anchor, least):
                other = (bucket.labels[at] != label) & (scores >= least())
                ids, scores = bucket.ids[at][other], scores[other]
                for low, high, best in ranges.values():
                    fits = (scores >= max(low, best.least())) & (scores <= high)
                    best.add(ids[fits], scores[fits])
            for s, (_, _, best) in ranges.items():
                found += [(own, s, i, n) for i, n in zip(best.ids.tolist(), best.scores.tolist())]
    return _table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _cells(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Each row in a block of its own side, once for every block of the other side."""
    placed = frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("size", "a", "b")


def _first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The first k rows of each key with their `rank`."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, anchor_block: int = ANCHOR_BLOCK, row_block: int = ROW_BLOCK,
) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Each anchor has up to `positives` positives, the best-scoring other rows of its label. A negative is a row of
    another label that scores from `LOWEST` to `HIGHEST` per cent of the positive; the best `negatives` are returned.
    """
    chosen = rows.where(is_anchor).select(F.col(id_column).alias("id")).distinct()
    rows = materialize(whole_vectors(rows, id_column, label, vector))
    anchors = materialize(rows.join(chosen, "id", "left_semi"))
    blocks = [max(1, math.ceil(n / most)) for n, most in ((anchors.count(), anchor_block), (rows.count(), row_block))]
    searched = _cells(rows, "b", blocks[1], "a", blocks[0])

    near = _cells(anchors, "a", blocks[0], "b", blocks[1]).cogroup(searched).applyInArrow(
        lambda a, b: _positives(a, b, positives), "anchor_id long, positive_id long, positive_score long"
    )
    near = materialize(_first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    scores = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    far = _cells(anchors.join(scores, "id"), "a", blocks[0], "b", blocks[1]).cogroup(searched).applyInArrow(
        lambda a, b: _negatives(a, b, negatives), "anchor_id long, positive_score long, negative_id long, negative_score long"
    )
    far = _first(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
