"""Documents that hold passages of an evaluation benchmark, found by greedy string tiling.

Document and benchmark item are compared as words without regard to case, in any script. Both are cut into
overlapping seeds of `seed` words; a document and an item that share a seed are tiled: the longest run
of words that both hold and that no earlier tile covers is marked, again and again, until no run of
`seed` words is left. The share of the item's words that tiles cover is its coverage. Tiles may lie in
any order, so a passage whose sentences were moved around is still found.

All documents are read once for each block of benchmark items. A block has at most `block_bytes` of
text (or one item), so what is sent to the executors stays bounded however large the benchmark is.

Defined cases: null texts have no words; items of fewer than `seed` words are never covered, as such a
short sequence also occurs by chance; repeated documents are each compared, repeated items each
reported; an empty benchmark covers nothing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.llm.wordhash import Words, chunks

SEED = 5
COVERAGE = 0.6
BLOCK_BYTES = 16_000_000
PAIRS = 1 << 20  # of equal seeds, held at once


def _words(texts: list[bytes]) -> Words:
    """The words of these texts after Unicode case folding; bytes that aren't UTF-8 stay as they are."""
    return Words([t.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape") for t in texts])


class Benchmark:
    """Seeds of a block of items, sorted so that many can be looked up at once."""

    def __init__(self, items: list[int | None], texts: list[str | None], seed: int = SEED):
        self.items, self.seed = items, seed
        words = _words([(t or "").encode() for t in texts])
        self.first, self.item = words.first, words.text_of()
        at = np.flatnonzero(words.whole(seed))
        self.distinct, code, self.count = np.unique(words.grams(seed)[at], return_inverse=True, return_counts=True)
        self.at = at[np.argsort(code, kind="stable")]  # the places of each distinct seed follow each other
        self.begin = np.cumsum(self.count) - self.count
        self.code = np.full(len(words), -1)
        self.code[at] = code

    def length(self, item: int) -> int:
        return int(self.first[item + 1] - self.first[item])


def tile(runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles among common runs (length, start in one text, start in the other).

    The longest run whose words are all free is marked; of one that is partly covered, the free parts
    of at least `least` words take part again. Equally long runs go by their starts.
    """
    heap = [(-n, a, b) for n, a, b in runs]
    heapq.heapify(heap)
    free_a, free_b = (np.ones(max((run[side] + run[0] for run in runs), default=0), bool) for side in (1, 2))
    tiles = []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = free_a[a : a - n] & free_b[b : b - n]
        if free.all():
            free_a[a : a - n] = free_b[b : b - n] = False
            tiles.append((-n, a, b))
        elif free.any():
            edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for begin, end in zip(edges[::2], edges[1::2]):
                if end - begin >= least:
                    heapq.heappush(heap, (begin - end, a + begin, b + begin))
    return tiles


def _expand(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers begin[i] to begin[i] + count[i] - 1 of every i, and that i."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) + (begin - np.cumsum(count) + count)[owner]


def common_runs(doc: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Maximal common runs (length, start, start) of two texts, each given as the codes of its seeds (-1: none).

    Of all pairs of equal seeds, which can be as many as both lengths multiplied, only those that begin or
    end a run are held at once.
    """
    doc, item = np.concatenate(([-1], doc, [-1])), np.concatenate(([-2], np.where(item < 0, -2, item), [-2]))
    order = np.argsort(item, kind="stable")
    begin, end = (np.searchsorted(item[order], doc, side) for side in ("left", "right"))
    begins, ends = [], []
    for part in chunks((end - begin).tolist(), PAIRS):
        owner, place = _expand(begin[part], (end - begin)[part])
        a, b = owner + part.start, order[place]
        for step, found in ((-1, begins), (1, ends)):
            edge = doc[a + step] != item[b + step]
            found.append(np.stack((a[edge] - b[edge], a[edge])))
    # On each diagonal, the runs' beginnings and ends take turns.
    (diagonal, first), (_, last) = (x[:, np.lexsort((x[1], x[0]))] for x in (np.hstack(begins), np.hstack(ends)))
    return list(zip((last - first + seed).tolist(), (first - 1).tolist(), (first - diagonal - 1).tolist()))


def _candidates(text: np.ndarray, code: np.ndarray, benchmark: Benchmark, coverage: float) -> Iterator[tuple[int, int]]:
    """(text, item) pairs whose common seeds, given by text and code, hold enough of the item's words."""
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.concatenate(([True], (np.diff(text) != 0) | (np.diff(code) != 0)))[: len(text)]
    text, code = text[new], code[new]
    cuts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.add.reduceat(benchmark.count[code], cuts) if len(cuts) else cuts
    cuts = np.append(cuts, len(text))
    for part in chunks(sizes.tolist(), PAIRS):
        own = slice(cuts[part.start], cuts[part.stop])
        owner, place = _expand(benchmark.begin[code[own]], benchmark.count[code[own]])
        at, of = benchmark.at[place], text[own][owner]
        order = np.lexsort((at, of))  # items lie one behind the other
        at, of = at[order], of[order]
        item = benchmark.item[at]
        pair = np.flatnonzero(np.concatenate(([True], (np.diff(of) != 0) | (np.diff(item) != 0))))
        step = np.minimum(np.diff(at, append=0), benchmark.seed)
        step[np.append(pair[1:], len(at)) - 1] = benchmark.seed
        item = item[pair]
        enough = np.add.reduceat(step, pair) >= coverage * (benchmark.first[item + 1] - benchmark.first[item])
        yield from zip(of[pair][enough].tolist(), item[enough].tolist())


def overlaps(texts: list[bytes], benchmark: Benchmark, coverage: float) -> Iterator[tuple[int, int, int]]:
    """(text, item, covered words) for each pair of at least this coverage."""
    seed, words = benchmark.seed, _words(texts)
    if len(words) < seed or not len(benchmark.distinct):
        return
    grams = words.grams(seed)
    code = np.minimum(np.searchsorted(benchmark.distinct, grams), len(benchmark.distinct) - 1)
    code[(benchmark.distinct[code] != grams) | ~words.whole(seed)] = -1
    hits = np.flatnonzero(code >= 0)
    for i, k in _candidates(words.text_of()[hits], code[hits], benchmark, coverage):
        doc, item = code[words.first[i] : words.first[i + 1]], benchmark.code[benchmark.first[k] : benchmark.first[k + 1]]
        covered = sum(n for n, _, _ in tile(common_runs(doc, item, seed), seed))
        if covered >= coverage * benchmark.length(k):
            yield i, k, covered


def _blocks(items: DataFrame, block_bytes: int, seed: int) -> Iterator[Benchmark]:
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(2 * size / block_bytes) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield Benchmark(rows["item_id"].to_pylist(), rows["text"].to_pylist(), seed)


def covered_items(
    docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, seed: int = SEED, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row for each document and benchmark item of which it covers at least `coverage`."""

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in tables.slices(batch):
                    found = list(overlaps(texts, block.value, coverage))
                    words = [block.value.length(k) for _, k, _ in found]
                    yield pa.record_batch(
                        [
                            part["doc_id"].take(pa.array([i for i, _, _ in found], pa.int64())),
                            pa.array([block.value.items[k] for _, k, _ in found], pa.int64()),
                            pa.array([n for _, _, n in found], pa.int64()),
                            pa.array([n / w for (_, _, n), w in zip(found, words)], pa.float64()),
                        ],
                        ["doc_id", "item_id", "covered_words", "coverage"],
                    )

        return run

    result = None
    for benchmark in _blocks(items, block_bytes, seed):
        block = docs.sparkSession.sparkContext.broadcast(benchmark)
        found = docs.select("doc_id", "text").mapInArrow(
            search(block), "doc_id long, item_id long, covered_words long, coverage double"
        )
        result = found if result is None else result.unionByName(found)
    return result


def without_benchmark(
    docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, seed: int = SEED, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that cover no benchmark item to this extent, with all their columns."""

    def keep(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in tables.slices(batch):
                    clean = np.ones(len(texts), bool)
                    clean[[i for i, _, _ in overlaps(texts, block.value, coverage)]] = False
                    yield part.filter(pa.array(clean))

        return run

    for benchmark in _blocks(items, block_bytes, seed):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(benchmark)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that cover at least 60 % of a benchmark item, with the item and its coverage."""
    return covered_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
