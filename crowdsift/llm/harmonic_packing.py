"""Packing of tokenised documents into sequences of one fixed capacity, by harmonic classes.

A piece of length n belongs to class k = capacity // n: k pieces of that class fit into a sequence and
fill at least k / (k + 1) of it. Each worker fills the sequences of every class with exactly k pieces,
without looking at other classes or workers; only the last, incomplete sequence of each class is broken
up again, and those few pieces share sequences, the longest first.

Documents are cut to suit the classes: whole sequences first, then pieces of capacity // k for the
largest that fits, until what is left fills its own class to `FILL`. Cuts depend on a document's length
alone, so texts are tokenised once and only lengths and checksums are shuffled.

Defined cases: a null or empty text is the separator alone; repeated documents are packed each; an
empty table gives an empty result. Strings of special tokens in a text become those tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.session import materialize

CAPACITY = 1024
FILL = 0.97
SEPARATOR = 0
TOKENS_PER_WORKER = 64_000_000
LEAST_TOKENS = 16  # that a piece counts as when work is dealt out
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's byte-level tokenizer splits texts into words, and its special token.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of ranks (a token in base64 and its id per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut_lengths(tokens: int, capacity: int = CAPACITY, fill: float = FILL) -> list[int]:
    """Lengths of the pieces of a document of so many tokens."""
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        fits = capacity // rest
        piece = rest if fits * rest >= fill * capacity or fits * rest + fits > capacity else capacity // (fits + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = load_tokenizer(path).encode_to_numpy
    for batch in batches:
        rows, starts, lengths, sums, totals = [], [], [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = np.append(encode(text, allowed_special="all") if text else [], SEPARATOR).astype("<u4")
            start = 0
            for length in cut_lengths(len(ids), capacity):
                rows.append(row)
                starts.append(start)
                lengths.append(length)
                sums.append(zlib.crc32(ids[start : start + length].tobytes()))
                totals.append(len(ids))
                start += length
        columns = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
        yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), *columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def fill_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset in it of each piece."""
    fits = capacity // lengths
    order = np.lexsort((-lengths, fits))
    kind, size = fits[order], lengths[order]
    first = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1]))) if len(kind) else np.zeros(0, int)
    count = np.diff(np.append(first, len(kind)))
    place = np.arange(len(kind)) - np.repeat(first, count)
    full = count // kind[first]
    base = np.cumsum(full) - full
    whole = place < np.repeat(full, count) * kind
    sequence = np.where(whole, np.repeat(base, count) + place // kind, -1)
    free: list[int] = []
    rest = np.flatnonzero(~whole)
    for i in rest[np.argsort(-size[rest], kind="stable")].tolist():
        room = next((b for b, r in enumerate(free) if r >= size[i]), None)
        if room is None:
            room = len(free)
            free.append(capacity)
        free[room] -= int(size[i])
        sequence[i] = int(full.sum()) + room
    by = np.argsort(sequence, kind="stable")
    before = np.cumsum(size[by]) - size[by]
    starts = np.concatenate(([True], sequence[by][1:] != sequence[by][:-1])) if len(by) else np.zeros(0, bool)
    offset = before - np.maximum.accumulate(np.where(starts, before, 0)) if len(by) else before
    out = np.zeros((2, len(lengths)), np.int64)
    out[:, order[by]] = sequence[by], offset
    return out[0], out[1]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, tokens_per_worker: int = TOKENS_PER_WORKER) -> DataFrame:
    """One row per piece: its place in the document, a checksum of its ids, and its place in a sequence."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, vocabulary, capacity), columns))
    # Short pieces count for more, as a worker also holds a row for each.
    tokens = pieces.agg(F.sum(F.greatest("length", F.lit(LEAST_TOKENS)))).first()[0] or 0
    workers = 1 + tokens // tokens_per_worker

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = fill_sequences(table["length"].to_numpy(), capacity)
        numbers = pa.array(sequence * workers + key[0].as_py())
        return table.drop_columns("worker").append_column("sequence_id", numbers).append_column("offset", pa.array(offset))

    worker = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(workers))
    return pieces.withColumn("worker", worker).groupBy("worker").applyInArrow(pack, columns + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(tables.read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
