"""Removal of long word sequences that occur more than once in a corpus.

Every window of `window` consecutive words is fingerprinted with a Rabin-Karp hash; a window whose
sequence starts anywhere else in the corpus is repeated, and the words that repeated windows cover are
removed. Overlapping windows merge into maximal intervals.

Counting every window would shuffle more bytes than the texts hold. Most windows can be ruled out
first: equal windows have the same smallest `seed`-word hash, and only about one position in thirteen
is the smallest of some window. Seeds are counted over the corpus, and only windows whose seed repeats
are counted themselves. Texts that occur as a whole more than once lose all words if they fill a window;
one of them stands for the others when windows are counted. The result is the same as that of counting
all windows.

Defined cases: a null text has no words; a text shorter than a window loses nothing; rows with equal
id and text are two occurrences of their windows and so remove each other; an empty table gives an
empty result. Input columns other than `doc_id` and `text` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.llm.wordhash import Words

WINDOW = 35
SEED = 10
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) over each run of `width` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_seeds(words: Words, window: int, seed: int) -> np.ndarray:
    """The smallest seed hash in each window; the largest integer where a window would leave its text."""
    width = window - seed + 1
    if len(words) < window:
        return np.zeros(0, np.uint64)
    least = _sliding(np.minimum, words.grams(seed), width)
    least[~words.whole(window)] = _NONE
    return least


def _seed_positions(words: Words, least: np.ndarray, seed: int, window: int) -> np.ndarray:
    """Positions whose seed hash is the smallest of at least one window that holds them."""
    width = window - seed + 1
    inside = np.where(least == _NONE, np.uint64(0), least)
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.maximum, np.concatenate((edge, inside, edge)), width)
    return np.flatnonzero(most == words.grams(seed))


def _seeds_of(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in tables.slices(batch):
            words = Words(texts)
            least = window_seeds(words, window, seed)
            if len(least):
                at = _seed_positions(words, least, seed, window)
                keys = part["row_key"].to_numpy()[words.text_of()[at]]
                yield pa.record_batch([tables.signed(words.grams(seed)[at]), pa.array(keys)], ["seed", "row_key"])


def _windows_of(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in tables.slices(batch):
            words = Words(texts)
            wanted = np.unique(part["seeds"].flatten().to_numpy()).view(np.uint64)
            at = np.flatnonzero(np.isin(window_seeds(words, window, seed), wanted))
            text = words.text_of()[at]
            yield pa.record_batch(
                [
                    tables.signed(words.grams(window)[at]),
                    pa.array(part["row_key"].to_numpy()[text]),
                    pa.array((at - words.first[text]).astype(np.int32)),
                    part["copied"].take(pa.array(text)),
                ],
                ["window", "row_key", "start", "copied"],
            )


def merge_windows(starts: list[int] | np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals [start, end) that windows at these starts cover."""
    found = np.unique(np.asarray(starts, np.int64))
    if not len(found):
        return []
    cut = np.flatnonzero(np.diff(found) > window)
    return list(zip(found[np.concatenate(([0], cut + 1))].tolist(), (found[np.concatenate((cut, [-1]))] + window).tolist()))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in tables.slices(batch):
            counts, removed, kept, spans = [], [], [], []
            for text, starts, copied in zip(texts, part["starts"].to_pylist(), part["copied"].to_pylist()):
                words = text.split()
                if copied and len(words) >= window:
                    intervals = [(0, len(words))]
                else:
                    intervals = merge_windows(starts or [], window)
                counts.append(len(words))
                for begin, end in reversed(intervals):
                    del words[begin:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
                spans.append([{"start": a, "end": b} for a, b in intervals])
            yield pa.record_batch(
                [
                    part["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "removed", "kept_text"],
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """One row per document: word counts, removed intervals (in words), and the text that is left,
    its words joined by one space, with its SHA-256."""
    docs = docs.select("doc_id", "text", tables.row_key("doc_id", "text").alias("row_key"))
    seeds = docs.select("text", "row_key").mapInArrow(
        lambda batches: _seeds_of(batches, window, seed), "seed long, row_key long"
    )
    repeated = seeds.groupBy("seed").count().where("count > 1").select("seed")
    wanted = seeds.join(repeated, "seed").groupBy("row_key").agg(F.collect_set("seed").alias("seeds"))

    texts = docs.select("row_key", F.xxhash64("text").alias("text_key"))
    whole = texts.groupBy("text_key").agg(F.count("*").alias("n"), F.min("row_key").alias("first")).where("n > 1")
    copies = texts.join(whole, "text_key").groupBy("row_key").agg(F.max(F.col("row_key") == F.col("first")).alias("first"))

    searched = wanted.join(copies, "row_key", "left").where("first IS NULL OR first")
    searched = searched.select("row_key", "seeds", F.col("first").isNotNull().alias("copied"))
    # All columns of docs are kept, so that this join and the last one use one shuffle of the texts.
    windows = docs.join(searched, "row_key").select(*docs.columns, "seeds", "copied").mapInArrow(
        lambda batches: _windows_of(batches, window, seed), "window long, row_key long, start int, copied boolean"
    )
    counts = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("copied").alias("copied"))
    twice = counts.where("n > 1 OR copied").select("window")
    starts = windows.where("NOT copied").join(twice, "window").groupBy("row_key").agg(F.collect_list("start").alias("starts"))
    marked = docs.join(starts, "row_key", "left").join(copies, "row_key", "left")
    return marked.select("doc_id", "text", "starts", F.col("first").isNotNull().alias("copied")).mapInArrow(
        lambda batches: _cut(batches, window),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, "
        "removed array<struct<start: int, end: int>>, kept_text string",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after sequences of 35 words that occur elsewhere are removed."""
    return remove_repeats(tables.read(spark, folder, "documents")).drop("kept_text")
