"""Pairs of users, counted where two blocks of users meet.

There can be far more pairs than comments, so pairs never move between tasks. Users are dealt into blocks, and
each two blocks meet in one task, which holds all that their users did and so counts their pairs to the end. A
task looks at a few users at a time, which bounds its memory however many pairs there are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How many matches, or pairs that could match, a task looks at together.
CHUNK = 1 << 21


def meet(users: DataFrame, rows: int, block_size: int, count: Callable, schema: str) -> DataFrame:
    """Apply ``count`` to each two blocks of ``users`` (userId, videos and more), and to each block with itself.

    ``rows`` is the number of videos listed by all users. The number of blocks and what a block holds both grow
    with its root: ``block_size`` rows are one block, and 100 times as many are 10 blocks of 10 times the rows.
    """
    blocks = max(1, math.ceil(math.sqrt(rows / block_size)))
    own = F.pmod(F.xxhash64("userId"), F.lit(blocks)).cast("int")
    met = users.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = met.withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")}).drop("_other")
    return dealt.repartition(blocks * (blocks + 1) // 2, "_i", "_j").groupBy("_i", "_j").applyInArrow(count, schema)


def _sides(table: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """User ids, sorted video ids, the user and the video of each listed video, and the rows of either block."""
    names = table["userId"].combine_chunks()
    lists = table["videos"].combine_chunks()
    user = np.repeat(np.arange(len(names)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    own = table["_own"].to_numpy()[user]
    sides = [np.flatnonzero(own == table[x][0].as_py()) for x in ("_i", "_j")]
    return names, coded.dictionary.take(pa.array(order)), user, rank[coded.indices.to_numpy()], sides


def _chunks(user: np.ndarray, size: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows sorted by user into runs of whole users whose sizes sum to about ``most``."""
    ends = np.append(np.flatnonzero(np.diff(user)) + 1, len(user))
    total = np.cumsum(size)[ends - 1]
    at, done = 0, 0
    while at < len(ends):
        upto = max(int(np.searchsorted(total, done + most, "right")), at + 1)
        yield slice(int(ends[at - 1]) if at else 0, int(ends[upto - 1]))
        at, done = upto, total[upto - 1]


def _expand(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions low, low + 1, ... of each range."""
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


def shared_videos(edges: DataFrame, rows: int, block_size: int) -> DataFrame:
    """userId1 < userId2 and ``weight``, the number of videos that both have among distinct (userId, videoId) edges."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, _, user, video, (left, right) = _sides(pa.Table.from_batches(list(batches)))
        if not len(left) or not len(right):
            return
        same = left[0] == right[0]
        right = right[np.argsort(video[right], kind="stable")]
        low, high = (np.searchsorted(video[right], video[left], side) for side in ("left", "right"))
        others, other = np.unique(user[right], return_inverse=True)
        mine = np.unique(user[left], return_inverse=True)[1]
        width = max(1, CHUNK // len(others))
        cuts = np.searchsorted(mine, np.arange(0, mine[-1] + 1 + width, width))
        for first, end in zip(cuts[:-1], cuts[1:]):
            weights = np.zeros(width * len(others), dtype=np.int64)
            base = mine[first] // width * width
            for part in _chunks(np.arange(first, end), (high - low)[first:end], CHUNK):
                at = slice(first + part.start, first + part.stop)
                size = high[at] - low[at]
                weights += np.bincount(np.repeat((mine[at] - base) * len(others), size) + other[_expand(low[at], size)], minlength=len(weights))
            found = np.flatnonzero(weights)
            a, b = found // len(others) + base, found % len(others)
            if same:
                found, a, b = (x[a < b] for x in (found, a, b))
            if len(found):
                pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a - base, b, weights[found])], ["a", "b", "n"])
                whose = names.take(pa.array(np.unique(user[left[first:end]])))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (whose, names.take(pa.array(others)), pairs)]
                yield pa.RecordBatch.from_arrays(lists, ["mine", "others", "pairs"])

    users = edges.groupBy("userId").agg(F.collect_list("videoId").alias("videos"))
    schema = "mine array<string>, others array<string>, pairs array<struct<a: int, b: int, n: int>>"
    met = meet(users, rows, block_size, count, schema).select("mine", "others", F.inline("pairs"))
    one, two = F.get("mine", F.col("a")), F.get("others", F.col("b"))
    return met.select(F.least(one, two).alias("userId1"), F.greatest(one, two).alias("userId2"), F.col("n").cast("long").alias("weight"))


def close_comments(comments: DataFrame, rows: int, window: int, min_videos: int, block_size: int) -> DataFrame:
    """userId1 < userId2, ``coCommentCount`` and ``sharedVideos``: at least ``min_videos`` videos on which both
    commented within ``window`` of each other. ``comments`` has userId, videoId and the time ``_t``, none null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        names, videos, user, video, (left, right) = _sides(table)
        if not len(left) or not len(right):
            return
        same = left[0] == right[0]
        times, moment = np.unique(table["times"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        earliest, latest = np.searchsorted(times, times - window), np.searchsorted(times, times + window, "right")
        place = video * (len(times) + 1)
        right = right[np.argsort((place + moment)[right])]

        def near(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            low, high = (np.searchsorted((place + moment)[of], (place + x[moment])[left]) for x in (earliest, latest))
            return low, high - low

        # Users with very many matches meet the other block in parts.
        parts = math.ceil(np.bincount(user[left], near(right)[1]).max() / (4 * CHUNK)) or 1
        for part in range(parts):
            some = right[user[right] % parts == part]
            low, size = near(some)
            for at in _chunks(user[left], size, CHUNK):
                a, b = np.repeat(user[left[at]], size[at]), user[some[_expand(low[at], size[at])]]
                first = user[left[at.start]]
                match = ((a - first) * len(names) + b) * len(videos) + np.repeat(video[left[at]], size[at])
                match = np.sort(match[a < b] if same else match)
                match = match[np.diff(match, prepend=-1) != 0]
                pair = match // len(videos)
                start = np.flatnonzero(np.diff(pair, prepend=-1))
                n = np.diff(start, append=len(pair))
                start, n = start[n >= min_videos], n[n >= min_videos]
                if len(n):
                    shared = videos.take(pa.array(match[_expand(start, n)] % len(videos)))
                    ends = pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32))
                    one, two = (names.take(pa.array(x)) for x in (pair[start] // len(names) + first, pair[start] % len(names)))
                    yield pa.RecordBatch.from_arrays([one, two, pa.array(n), pa.ListArray.from_arrays(ends, shared)], ["one", "two", "n", "shared"])

    users = comments.groupBy("userId").agg(F.collect_list(F.struct("videoId", "_t")).alias("_c"))
    listed = users.select("userId", F.col("_c.videoId").alias("videos"), F.col("_c._t").alias("times"))
    active = listed.where(F.size(F.array_distinct("videos")) >= min_videos)
    met = meet(active, rows, block_size, count, "one string, two string, n long, shared array<string>")
    return met.select(
        F.least("one", "two").alias("userId1"), F.greatest("one", "two").alias("userId2"),
        F.col("n").alias("coCommentCount"), F.col("shared").alias("sharedVideos"),
    )
