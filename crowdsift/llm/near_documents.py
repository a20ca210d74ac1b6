"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without approximation.

A document's set holds its distinct shingles of `n` consecutive words (ASCII letters in lower case); a
text of fewer words has its whole word sequence as its only shingle. Two documents are linked if their
sets' intersection is at least `percent` per cent of their union.

1. Documents of equal sets count as one from the start, however many there are.
2. Shingles are ordered by their rarest word, from word counts over the whole corpus. Sets that are
   similar enough share one of the first few shingles in this (or any common) order, so only those are
   compared across documents. Rare words make them occur in few other documents, and one that holds a
   word which occurs once in the corpus is left out, as no other document can share it. These prefixes
   are long enough for similar sets to share `MEETINGS` shingles, so a document that shares fewer has
   no similar one.
3. Of the documents that share such a shingle, the one with the smallest key is the hub. Every document
   joins the blocks of its hubs, usually one or two, so each similar pair meets in a block.
4. Most meetings in a block are chance, or due to a passage that many unlike documents share. Counts of the
   shingles by hash bucket show which sets differ too much, before any text is moved.
5. In a block, a T-occurrence search finds the documents that hold at least T shingles of a given one:
   inverted lists of shingles are divided into a few long and the remaining short ones (DivideSkip).
   Short lists are merged, and the long ones are only probed by binary search for the documents that
   the merge leaves.

Documents found near the hub are known to be connected, so only the others are searched for. Blocks of
more than `block` documents, or of very long ones, are cut into slices, each with the hub. Documents that aren't near the hub are
then cut into parts of about `block` documents too, and each part is compared with each slice in a task of
its own. So no task holds more than two slices, and no step lists all pairs of a group.

Defined cases: a null or blank text has an empty set and links with nothing; rows that repeat an id are
separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.llm.components import connected_components
from crowdsift.llm.wordhash import Words, mix
from crowdsift.session import materialize

COUNTER_BITS = 24
MEMBER_BITS = 25
STRIPES = 64
BLOCK = 2000
BLOCK_SHINGLES = 1_000_000
MEETINGS = 4
LONG_LIST = 500
CELL = ["hub", "part", "slice"]


def _slots(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def word_levels(docs: DataFrame) -> np.ndarray:
    """How often words occur in the corpus: a logarithmic level for each of 2 ** `COUNTER_BITS` hash
    slots, 0 where at most one word fell. Its size is the same for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, texts in tables.slices(batch):
                slots, times = np.unique(_slots(Words(texts, lower=True)), return_counts=True)
                total[slots] += times.astype(np.uint32)
        for stripe, part in enumerate(np.split(total, STRIPES)):
            yield pa.record_batch([pa.array([stripe], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)])], ["stripe", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, packed in zip(batch["stripe"].to_pylist(), batch["counts"]):
                part = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32).astype(np.int64)
                totals[stripe] = totals.get(stripe, 0) + part
        levels = [np.minimum(np.ceil(6 * np.log2(np.maximum(x, 1))), 255).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.record_batch([pa.array(totals.keys(), pa.int32()), pa.array(levels, pa.binary())], ["stripe", "levels"])

    rows = (
        docs.select("text").mapInArrow(count, "stripe int, counts binary").repartition(STRIPES, "stripe")
        .mapInArrow(add, "stripe int, levels binary").collect()
    )
    levels = np.zeros((STRIPES, (1 << COUNTER_BITS) // STRIPES), np.uint8)
    for row in rows:
        levels[row["stripe"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def shingle_sets(words: Words, n: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and level of every distinct shingle, by text, then level (0 if not asked for), then hash."""
    text = words.text_of()
    size = np.diff(words.first)
    rarity = levels[_slots(words)] if levels is not None else np.zeros(len(words), np.uint8)
    owners, hashes, ranks = [], [], []
    for k in range(1, n + 1):  # texts of k < n words have one shingle of k words
        grams = words.grams(k)
        at = np.flatnonzero(words.whole(k)) if k == n else words.first[:-1][size == k]
        least = rarity[at]
        for i in range(1, k):
            least = np.minimum(least, rarity[at + i])
        owners.append(text[at])
        hashes.append(grams[at])
        ranks.append(least)
    text, value, rank = (np.concatenate(x) for x in (owners, hashes, ranks))
    order = np.lexsort((value, rank, text))
    text, value, rank = text[order], value[order], rank[order]
    new = np.concatenate(([True], (value[1:] != value[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.zeros(0, bool)
    return text[new], value[new], rank[new]


def _set_keys(text: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a key that equal sets share."""
    size = np.bincount(text, minlength=count)
    total = np.zeros(count, np.uint64)
    np.add.at(total, text, mix(value))
    return size, mix(total + size.astype(np.uint64))


def bucket_counts(text: np.ndarray, value: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each text, how many of its shingles fall into each hash bucket, modulo 256.

    There is a bucket for every 8 to 16 shingles, as a power of two, so counts of unlike texts differ widely.
    """
    width = 1 << np.ceil(np.log2(np.maximum(size / 16, 1))).astype(np.int64)
    ends = np.cumsum(width)
    slot = (value & (width[text] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.bincount((ends - width)[text] + slot, minlength=width.sum()).astype(np.uint8).tobytes()
    return [counts[end - k : end] for end, k in zip(ends.tolist(), width.tolist())]


def may_be_similar(buckets: list[bytes], size: np.ndarray, percent: int, searched: np.ndarray | None = None) -> np.ndarray:
    """Whether each set may be similar to another one of these; if `searched` marks some sets, only pairs
    with one of them count.

    Counts of two sets differ by no more than the sets do, also once modulo 256 or added up to fewer
    buckets, so no similar pair is missed.
    """
    width = np.array([len(x) for x in buckets])
    found = np.zeros(len(buckets), bool)
    searched = np.ones(len(buckets), bool) if searched is None else searched
    for least in np.unique(width).tolist():
        at = np.flatnonzero(width >= least)
        counts = np.stack([np.frombuffer(buckets[i], np.uint8).reshape(-1, least).sum(0, dtype=np.uint8) for i in at])
        for i in np.flatnonzero(width[at] == least):
            one = at[i]
            open_pairs = (searched[at] | searched[one]) & ~(found[at] & found[one])
            open_pairs &= 100 * np.minimum(size[at], size[one]) >= percent * np.maximum(size[at], size[one])
            open_pairs[i] = False
            others = np.flatnonzero(open_pairs)
            if len(others):
                apart = np.abs((counts[others] - counts[i]).view(np.int8)).view(np.uint8).sum(1, dtype=np.int64)
                near = others[(100 + percent) * apart <= (100 - percent) * (size[at[others]] + size[one])]
                found[at[near]] = True
                found[one] |= len(near) > 0
    return found


def _profile(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in tables.slices(batch):
            text, value, _ = shingle_sets(Words(texts, lower=True), n)
            size, key = _set_keys(text, value, len(texts))
            keys = pa.array(key.view(np.int64), mask=size == 0)
            buckets = pa.array(bucket_counts(text, value, size), pa.binary())
            yield pa.record_batch(
                [part["doc_id"], part["row_key"], pa.array(size), keys, buckets],
                ["doc_id", "row_key", "n_shingles", "set_key", "buckets"],
            )


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, percent: int, levels, among=None) -> Iterator[pa.RecordBatch]:
    """The first shingles of each text, rare ones first; only those that may be `among` others, if given."""
    for batch in batches:
        for _, texts in tables.slices(batch):
            text, value, rank = shingle_sets(Words(texts, lower=True), n, levels.value)
            size, key = _set_keys(text, value, len(texts))
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            needed = -(-size * percent // 100)
            wanted = (place < (size - needed)[text] + MEETINGS) & (rank > 0)
            if among:
                wanted &= _is_set(among.value, value)
            text = text[wanted]
            columns = [tables.signed(value[wanted]), tables.signed(key[text]), pa.array(size[text], pa.int32())]
            yield pa.record_batch(columns, ["shingle", "set_key", "size"])


class Block:
    """Inverted lists over the shingle sets of some documents."""

    def __init__(self, texts: list[bytes], n: int, percent: int):
        self.percent = percent
        text, value, _ = shingle_sets(Words(texts, lower=True), n)
        self.size = np.bincount(text, minlength=len(texts))
        order = np.lexsort((text, value))
        text = text.astype(np.uint16 if len(texts) < 1 << 16 else np.int64)
        starts = np.flatnonzero(np.concatenate(([True], value[order][1:] != value[order][:-1])))
        length = np.diff(np.concatenate((starts, [len(order)])))
        shared = length > 1
        self.lists = [text[order[a : a + k]] for a, k in zip(starts[shared].tolist(), length[shared].tolist())]
        self.of: list[list[int]] = [[] for _ in texts]
        for i, members in enumerate(self.lists):
            for member in members.tolist():
                self.of[member].append(i)

    def near(self, query: int) -> np.ndarray:
        """The other documents linked with this one."""
        own = sorted((self.lists[i] for i in self.of[query]), key=len)
        least = -(-int(self.size[query]) * self.percent // 100)
        if len(own) < least:
            return np.zeros(0, np.int64)
        # Probing costs a call for each list, so only lists of many documents count as long.
        many = sum(len(x) >= LONG_LIST for x in own)
        long = min(least - 1, many, int(least / (math.log2(len(own[-1])) + 1)))
        merged = np.sort(np.concatenate(own[: len(own) - long]), kind="stable")  # merges the sorted lists
        starts = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
        docs, overlap = merged[starts].astype(np.int64), np.diff(np.append(starts, len(merged)))
        left = (overlap >= least - long) & (docs != query)
        docs, overlap = docs[left], overlap[left]
        for members in own[len(own) - long :]:
            at = np.searchsorted(members, docs.astype(members.dtype))
            overlap += members[np.minimum(at, len(members) - 1)] == docs
        return docs[100 * overlap >= self.percent * (self.size[query] + self.size[docs] - overlap)]


def _links(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Links (a, b) that connect what the similar pairs of one cell connect.

    Documents marked as settled are already known to be connected with the hub. One that joins them
    needs no search of its own: its pairs with other settled documents add nothing, and any other
    document is searched for itself, here or in another cell.
    """
    keys, at = np.unique(table["set_key"].to_numpy(), return_index=True)
    table = table.take(pa.array(at))
    hub = table["hub"][0].as_py()
    block = Block(tables.byte_strings(table["text"].combine_chunks()), n, percent)
    searched = table["searched"].to_numpy()
    settled = table["settled"].to_numpy() | (keys == hub)
    group = np.where(settled, 0, np.arange(1, len(keys) + 1))
    for query in [*np.flatnonzero(searched & (keys == hub)).tolist(), *np.flatnonzero(searched & ~settled).tolist()]:
        if group[query] or keys[query] == hub:
            joined = np.unique(group[np.append(block.near(query), query)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    ends = np.where(group > 0, keys[np.maximum(group, 1) - 1], hub)
    new = ~settled & (ends != keys)
    return pa.table({"a": keys[new], "b": ends[new]})


def _hub_members(prefixes: Callable[..., DataFrame], percent: int) -> DataFrame:
    """(set_key, hub): the sets that share a shingle, under the smallest of their keys.

    Sets that meet others less often than similar sets do are left out, unless they are a hub. Such
    chance meetings are most of all meetings in a large corpus.
    """
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("set_key", "size") for f in (F.min, F.max)]
    lists = prefixes().groupBy("shingle").agg(*ends, F.count("*").alias("n")).where("min_set_key <> max_set_key")
    lists = materialize(lists.where((F.col("n") > 2) | (100 * F.col("min_size") >= percent * F.col("max_size"))))
    def enough(count: str, size: str):
        return F.col(count) >= F.least(F.lit(MEETINGS), F.ceil(F.col(size) * percent / 100))

    pairs = lists.where("n = 2").groupBy("min_set_key", "max_set_key").agg(
        F.count("*").alias("times"), F.min("min_size").alias("size"), F.max("max_size").alias("max_size")
    )
    # Two sets that meet alone too rarely are not similar, or also meet in a longer list.
    hub = F.when(enough("times", "max_size"), F.col("min_set_key")).alias("hub")
    two = pairs.select(F.explode(F.array("min_set_key", "max_set_key")).alias("set_key"), hub, "times", "size")
    more = lists.where("n > 2").select("shingle", F.col("min_set_key").alias("hub"))
    held = prefixes(_members(more, "shingle")).join(more, "shingle")
    held = held.groupBy("set_key", "hub").agg(F.count("*").alias("times"), F.min("size").alias("size"))
    sets = two.union(held).groupBy("set_key").agg(
        F.collect_set("hub").alias("hubs"), F.sum("times").alias("times"), F.min("size").alias("size")
    )
    members = sets.select("set_key", F.explode("hubs").alias("hub"), enough("times", "size").alias("enough"))
    return members.where("enough OR set_key = hub").select("set_key", "hub")


def _members(rows: DataFrame, key: str) -> Broadcast:
    """A bitmap of 2 ** `MEMBER_BITS` slots, set where a key, a 64-bit hash, falls.

    It keeps most rows without a partner out of a join, and its size is the same for any corpus.
    """
    slot = F.shiftrightunsigned(key, 64 - MEMBER_BITS) + 1
    parts = (
        rows.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    )
    bits = np.zeros((1 << MEMBER_BITS) // 8, np.uint8).reshape(-1, 4096)
    for part in parts:
        bits[part["bucket"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits.ravel())


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's slot is set in a bitmap of `_members`."""
    at = keys >> np.uint64(64 - MEMBER_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _possibly_among(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Rows whose key may be among the others'."""
    members = _members(others, key)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_is_set(members.value, batch[key].to_numpy().view(np.uint64))))

    return rows.mapInArrow(select, rows.schema)


def _pieces(block: int) -> Column:
    """Into how many pieces a group is cut, so that each has about `block` documents and `BLOCK_SHINGLES`
    shingles at most."""
    return F.ceil(F.greatest(F.count("*") / block, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def slice_cells(members: DataFrame) -> DataFrame:
    """Each slice of each block as a cell, with the hub in all of its block's slices."""
    everywhere = F.sequence(F.lit(0), F.col("slices") - 1)
    slices = F.when(F.col("hub") == F.col("set_key"), everywhere).otherwise(F.array("slice"))
    return members.withColumns(
        {"slice": F.explode(slices), "part": F.lit(0), "searched": F.lit(True), "settled": F.lit(False)}
    )


def visitor_cells(members: DataFrame, links: DataFrame, block: int) -> DataFrame:
    """Cells that compare the documents not linked with their hub, in parts of about `block`, with every slice."""
    others = members.where("slices > 1 AND set_key <> hub")
    near_hub = links.select(F.col("a").alias("set_key"), F.col("b").alias("hub"))
    visitors = materialize(others.join(near_hub, ["set_key", "hub"], "left_anti"))
    parts = visitors.groupBy("hub").agg(_pieces(block).alias("parts"))
    searched = visitors.join(parts, "hub").withColumns({
        "part": F.pmod(F.xxhash64("set_key"), "parts").cast("int"),
        "slice": F.explode(F.sequence(F.lit(0), F.col("slices") - 1)),
        "searched": F.lit(True),
        "settled": F.lit(False),
    })
    known = visitors.select("set_key", "hub", F.lit(False).alias("settled"))
    there = others.join(parts, "hub").join(known, ["set_key", "hub"], "left").withColumns({
        "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
        "searched": F.lit(False),
        "settled": F.coalesce("settled", F.lit(True)),
    })
    return searched.unionByName(there)


def _search(cells: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each cell. Only texts of sets that may be similar are moved."""
    columns = [*CELL, "set_key", "row_key", "searched", "settled"]

    def select(table: pa.Table) -> pa.Table:
        table = table.sort_by([("set_key", "ascending"), ("searched", "descending")])
        table = table.take(pa.array(np.unique(table["set_key"].to_numpy(), return_index=True)[1]))
        searched = table["searched"].to_numpy()
        found = may_be_similar(table["buckets"].to_pylist(), table["n_shingles"].to_numpy(), percent, searched)
        return table.select(columns).filter(pa.array(found))

    cells = cells.select(*columns, "n_shingles", "buckets")
    chosen = materialize(cells.groupBy(*CELL).applyInArrow(select, cells.select(*columns).schema))
    rows = chosen.join(_possibly_among(docs.select("row_key", "text"), chosen, "row_key"), "row_key")
    return materialize(rows.groupBy(*CELL).applyInArrow(lambda t: _links(t, n, percent), "a long, b long"))


def _with_components(docs: DataFrame, n: int, percent: int, block: int = BLOCK) -> DataFrame:
    """One row per document: `doc_id`, `row_key`, `n_shingles` and `component`, a key that linked documents
    share, null for empty sets."""
    docs = docs.select("doc_id", "text", tables.row_key("doc_id", "text").alias("row_key"))
    levels = docs.sparkSession.sparkContext.broadcast(word_levels(docs))
    profile = materialize(
        docs.mapInArrow(
            lambda batches: _profile(batches, n),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_key long, buckets binary",
        )
    )

    def prefixes(among: Broadcast | None = None) -> DataFrame:
        return docs.select("text").mapInArrow(
            lambda batches: _prefixes(batches, n, percent, levels, among), "shingle long, set_key long, size int"
        )

    members = materialize(_hub_members(prefixes, percent))
    levels.unpersist()
    one = profile.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")
    )
    members = materialize(members.join(one, "set_key"))
    blocks = members.groupBy("hub").agg(F.count("*").alias("count"), _pieces(block).alias("slices")).where("count > 1").drop("count")
    members = members.join(blocks, "hub")
    members = materialize(members.withColumn("slice", F.pmod(F.hash("set_key"), "slices")))
    links = _search(slice_cells(members), docs, n, percent)
    if not members.where("slices > 1").isEmpty():
        links = links.union(_search(visitor_cells(members, links, block), docs, n, percent))
    groups = connected_components(links).select(F.col("node").alias("set_key"), "component")
    grouped = profile.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    return grouped.select("doc_id", "row_key", "n_shingles", "component")


def group_documents(docs: DataFrame, n: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row per document: `doc_id`, `row_key`, `n_shingles` and `component_id`, the smallest id
    that links reach, itself included."""
    grouped = _with_components(docs, n, percent, block)
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "component", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group by id, then by content, with all its columns; null ids come last."""
    grouped = _with_components(docs, n, percent)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min(place).alias("first"))
    kept = first.select("first.row_key").union(grouped.where("component IS NULL").select("row_key")).distinct()
    keyed = docs.withColumn("row_key", tables.row_key("doc_id", "text"))
    return keyed.join(kept, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap to 90 %."""
    return group_documents(tables.read(spark, folder, "documents"), n=3, percent=90).drop("row_key")
