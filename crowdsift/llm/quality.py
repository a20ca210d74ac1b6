"""A quality score for every text: logistic regression on hashed word n-grams.

The features of a text are its words and word pairs, and runs of up to three word shapes (letter case,
digits, punctuation, length, and whether a word repeats the one before), each hashed to one of
2 ** `BITS` weights and counted by its share of the text. Shapes let the model judge words that it has
never seen. Weights are learned by follow-the-regularised-leader updates (FTRL-proximal), which give
each weight its own step size and keep unused ones at zero.

The model is fitted on at most `SAMPLE_ROWS` labelled documents, chosen by a hash of their id, so its
cost does not grow with the corpus; all documents are scored, in one pass and without a shuffle.

Defined cases: a null or blank text has only the bias as its feature; labels that are null are not
learned from; if no labels are left, every score is 0.5. Only the text is an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.llm import tables
from crowdsift.llm.wordhash import Words, mix

BITS = 18
SAMPLE_ROWS = 6000
EPOCHS = 6
ACCEPT = 0.7
_FOLDS, _HELD_OUT_FOLD = 4, 2


def _shapes(words: Words) -> np.ndarray:
    """A small integer for the look of each word."""
    raw = np.frombuffer(words.data, np.uint8)
    length = (words.end - words.start).astype(np.int64)

    def share(of: np.ndarray) -> np.ndarray:
        """0 if none of a word's bytes are of this kind, 1 if some, 2 if most."""
        total = np.concatenate(([0], np.cumsum(of, dtype=np.int32)))
        count = total[words.end] - total[words.start]
        return (count > 0).astype(np.int64) + (2 * count > length)

    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122) | (raw >= 128)
    upper = (raw >= 65) & (raw <= 90)
    digit = (raw >= 48) & (raw <= 57)
    again = np.concatenate(([False], words.hash[1:] == words.hash[:-1])) if len(length) else np.zeros(0, bool)
    last = np.where(letter[words.end - 1], 0, raw[words.end - 1]).astype(np.int64)
    code = share(upper)
    for part, size in ((share(digit), 3), (share(~letter & ~digit), 3), (np.minimum(length // 4, 4), 5), (again, 2), (last, 256)):
        code = code * size + part
    return code


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Weight index of every n-gram of several texts, and the text that it belongs to."""
    text, shape = words.text_of(), mix(_shapes(words).astype(np.uint64) + np.uint64(77))
    index, owner = [], []
    for kind, (codes, n) in enumerate(((words.hash, 1), (words.hash, 2), (shape, 1), (shape, 2), (shape, 3))):
        if len(codes) < n:
            continue
        joined = codes[: len(codes) - n + 1] + np.uint64(kind)
        for k in range(1, n):
            joined = mix(joined) + codes[k : len(codes) - n + 1 + k]
        inside = text[n - 1 :] == text[: len(text) - n + 1]
        index.append((mix(joined) >> np.uint64(64 - BITS))[inside])
        owner.append(text[: len(text) - n + 1][inside])
    if not index:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(index).astype(np.int64), np.concatenate(owner)


class Model:
    """Weights by feature, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        index, owner = features(Words(texts))
        count = np.bincount(owner, minlength=len(texts))
        total = np.bincount(owner, weights=self.weights[index], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -35, 35)))


def fit(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, rate: float = 0.1, l1: float = 1e-5, l2: float = 1e-6) -> Model:
    """FTRL-proximal logistic regression over the texts in the given order."""
    rows = []
    for text, label in zip(texts, labels):
        index, count = np.unique(features(Words([text]))[0], return_counts=True)
        rows.append((index.astype(np.int32), (count / max(1, count.sum())).astype(np.float32), label))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = np.array([1 << BITS])

    def weights(i) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / (np.sqrt(n[i]) / rate + l2))

    for _ in range(epochs):
        for index, value, label in rows:
            i, x = np.concatenate((index, bias)), np.concatenate((value, [0.1]))
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate
            z[i] += g - step * w
            n[i] += g * g
    every = weights(slice(None))
    return Model(every[:-1].astype(np.float32), float(every[-1]) * 0.1)


def fold(doc_id: Column) -> Column:
    """0 to 3 from the CRC-32 of the id's text; fold 2 is kept for tests of the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % _FOLDS


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on labelled documents outside the held-out fold, at most `sample_rows` of them."""
    known = labels.where(F.col(target).isNotNull() & (fold(F.col("doc_id")) != _HELD_OUT_FOLD))
    chosen = known.select("doc_id", F.col(target).cast("int").alias("_label")).orderBy(F.xxhash64("doc_id"), "_label").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += tables.byte_strings(batch["text"])
            marks += batch["_label"].to_pylist()
        model = fit(texts, marks)
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    row = sample.mapInArrow(learn, "weights binary, bias double").first()
    return Model(np.frombuffer(row["weights"], np.float32), row["bias"]) if row else Model(np.zeros(1 << BITS, np.float32), 0.0)


def with_scores(docs: DataFrame, model: Model, score_column: str = "score") -> DataFrame:
    """The same rows and columns with the score (0 to 1, higher is better) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(texts) for _, texts in tables.slices(batch)]
            column = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, score_column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, tables.read(spark, folder, "labels"))
    return with_scores(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id")) == _HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
