"""Document operators against plain versions, on rows built here and with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from crowdsift.llm import benchmark_overlap, hilbert_shards, near_documents, quality, repeated_windows, tables
from crowdsift.llm.wordhash import Words
from crowdsift.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def corpus(seed: int = 1) -> list[tuple]:
    """Invented texts with copies, edited copies, a shared passage, repetition, nulls and blanks."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "é", "ÀB"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    passage = prose(50)
    texts += [f"{prose(10)}\n{passage}\t{prose(k)}" for k in range(6)]
    for base in texts[:8]:
        edited = base.split()
        edited[rng.randrange(len(edited))] = "changed"
        texts += [base, base.upper(), " ".join(edited)]
    texts += [None, None, "", " \t\n", "one", "one", "again " * 200, prose(5000)]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def test_word_hashes_match_words():
    texts = [b"", b"a b  c", b" A\xc3\xa9\x0b\tb ", b"b", b"a b"]
    found = Words(texts, lower=True)
    assert np.diff(found.first).tolist() == [0, 3, 2, 1, 2]
    seen = [w.lower() for t in texts for w in t.split()]
    assert all((x == y) == (a == b) for (x, a), (y, b) in itertools.product(zip(seen, found.hash), repeat=2))
    assert found.grams(2)[found.whole(2)].tolist()[0] == found.grams(2)[found.whole(2)].tolist()[-1]


def test_repeated_windows_are_removed(docs):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    count = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for doc_id, text in rows:
        covered = {p for i in range(len(text) - 34) if count[tuple(text[i : i + 35])] > 1 for p in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(text) if i not in covered)
        expected.append((doc_id or -1, len(text), len(covered), hashlib.sha256(kept).hexdigest()))
    found = repeated_windows.remove_repeats(docs).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept_sha256) for r in found) == sorted(expected)
    assert sum(r.n_removed for r in found) > 500
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in found)


@pytest.mark.parametrize("n,percent,block", [(3, 90, 2000), (5, 80, 2), (2, 50, 3)])
def test_near_documents_match_all_pairs(docs, n, percent, block):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect() if r.doc_id is not None]
    sets = []
    for _, text in rows:
        low = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in text]
        sets.append({tuple(low[i : i + n]) for i in range(len(low) - n + 1)} or ({tuple(low)} if low else set()))
    group = [i for i, _ in rows]
    changed = True
    pairs = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    found = near_documents.group_documents(docs.where("doc_id IS NOT NULL"), n, percent, block).collect()
    expected = sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert len(set(group)) < len(rows) - 8


def test_unlike_documents_of_a_large_block_meet_in_bounded_cells(spark):
    count, block = 600, 50
    members = spark.range(count).selectExpr("id AS set_key", "0L AS hub", "12 AS slices", "pmod(hash(id), 12) AS slice", "9L AS n_shingles")
    near = spark.range(1, 100).selectExpr("id AS a", "0L AS b")
    cells = defaultdict(list)
    for row in near_documents.visitor_cells(members, near, block).collect():
        cells[row.part, row.slice].append(row)
    assert max(map(len, cells.values())) < 4 * block
    met = {(a.set_key, b.set_key) for rows in cells.values() for a in rows if a.searched for b in rows if not b.searched}
    assert met == set(itertools.product(range(100, count), range(1, count)))
    assert {r.set_key for rows in cells.values() for r in rows if r.settled} == set(range(1, 100))


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_bucket_counts_miss_no_similar_pair(percent):
    rng = np.random.default_rng(percent)
    base = rng.integers(0, 1 << 63, 9000, np.uint64)
    ends = [40, 44, 47, 60, 1000, 1090, 1200, 1999, 2100, 7000, 8000, 9000]
    sets = [base[:end] for end in ends] + [rng.integers(0, 1 << 63, n, np.uint64) for n in (1050, 8500)]
    size = np.array([len(x) for x in sets])
    counts = near_documents.bucket_counts(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), size)
    found = near_documents.may_be_similar(counts, size, percent)
    near = [any(i != j and j < 12 and 100 * min(a, b) >= percent * max(a, b) for j, b in enumerate(ends)) for i, a in enumerate(ends)]
    assert all(found[:12][near])
    if percent >= 80:  # below, the filter lets unlike sets pass to the exact search
        assert not found[12:].any()


def test_one_document_of_each_group_stays(docs):
    groups = {r.doc_id: r.component_id for r in near_documents.group_documents(docs).collect()}
    kept = near_documents.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({g for i, g in groups.items() if i is not None})


def test_one_document_of_each_group_stays_if_ids_repeat(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(i, f"{text} {end}", None, None, None, None) for i in (7, None) for end in ("a", "b", "c")]
    rows += [(None, f"{text[::-1]} {end}", None, None, None, None) for end in ("a", "b")]
    kept = near_documents.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.text[:2]) for r in kept) == [(False, "w0"), (True, text[::-1][:2])]


def test_hilbert_curve_visits_neighbours(spark):
    for dimensions, bits in ((2, 3), (3, 2), (3, 1)):
        points = [(list(p),) for p in itertools.product(range(1 << bits), repeat=dimensions)]
        placed = hilbert_shards.with_curve_place(spark.createDataFrame(points, "p array<bigint>"), "p", dimensions, "at", bits).collect()
        order = [r.p for r in sorted(placed, key=lambda r: r["at"])]
        assert sorted(r["at"] for r in placed) == list(range(len(points)))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(order, order[1:]))


def test_shards_hold_equal_counts_without_gaps(docs):
    shards = defaultdict(list)
    for row in hilbert_shards.assign_shards(docs, ["source", "lang", "doc_id"], ["doc_id"]).collect():
        shards[row.shard].append(row.slot)
    assert sorted(shards) == list(range(8))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_reordered_benchmark_passages_are_found(spark):
    item = " ".join(f"b{i}" for i in range(40))
    parts = item.split()
    rows = [
        (1, "x y " + item.upper() + " z", None, None, None, None),
        (2, " ".join(parts[20:] + ["between"] + parts[:20]), None, None, None, None),
        (3, " ".join(parts[:12]), None, None, None, None),
        (4, None, None, None, None, None),
        (5, "", None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "b1 b2"), (10, " ".join(f"c{i}" for i in range(30)))], "item_id long, text string")
    for block in (benchmark_overlap.BLOCK_BYTES, 200):
        found = benchmark_overlap.covered_items(docs, items, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words) for r in found) == [(1, 7, 40), (2, 7, 40)]
        clean = benchmark_overlap.without_benchmark(docs, items, block_bytes=block)
        assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]
    assert benchmark_overlap.covered_items(docs, items.limit(0)).count() == 0


def _tiled_words(doc, item, seed):
    """Words of the item that greedy string tiling covers, by trying every pair of places again for each tile."""
    doc, item, covered = list(doc), list(item), 0
    while True:
        best = (0, 0, 0)
        for a, b in itertools.product(range(len(doc)), range(len(item))):
            n = 0
            while a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]:
                n += 1
            best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < seed:
            return covered
        covered += n
        doc[a : a + n], item[b : b + n] = [None] * n, [0] * n


@pytest.mark.parametrize("pairs", [benchmark_overlap.PAIRS, 5])
def test_coverage_matches_plain_tiling(monkeypatch, pairs):
    monkeypatch.setattr(benchmark_overlap, "PAIRS", pairs)
    rng = np.random.default_rng(3)
    for letters in (1, 2, 2, 3, 3, 3):
        docs, items = ([rng.integers(1, letters + 1, rng.integers(0, 25)).tolist() for _ in range(5)] for _ in range(2))
        benchmark = benchmark_overlap.Benchmark(list(range(5)), [" ".join(map(str, x)) for x in items], 3)
        found = benchmark_overlap.overlaps([" ".join(map(str, x)).encode() for x in docs], benchmark, 0.5)
        plain = {(i, k): _tiled_words(d, x, 3) for i, d in enumerate(docs) for k, x in enumerate(items)}
        assert {(i, k): n for i, k, n in found} == {p: n for p, n in plain.items() if n and n >= 0.5 * len(items[p[1]])}


def test_benchmark_passages_in_accented_capitals_are_found():
    item = "Où était la forêt près du château, où l'été passé les élèves fêtaient Noël? Straße, Ёлка, ΟΔΟΣ"
    benchmark = benchmark_overlap.Benchmark([1], [item])
    for copy in (item.upper(), item.lower(), item):
        assert list(benchmark_overlap.overlaps([copy.encode()], benchmark, 1.0)) == [(0, 0, len(item.split()))]


def test_tiles_take_the_longest_run_first():
    # The longest run wins; of the one that it cuts, the free part is still long enough.
    assert benchmark_overlap.tile([(6, 0, 0), (9, 4, 20)], 3) == [(9, 4, 20), (4, 0, 0)]
    assert benchmark_overlap.tile([(6, 0, 0), (9, 4, 20)], 5) == [(9, 4, 20)]


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.document_quality(spark, folder)
    known = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert len(known) > 50
    assert np.mean([r.predicted == r.quality for r in known]) > 0.95


def test_quality_scores_odd_texts(docs, spark):
    unlabelled = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scored = quality.with_scores(docs, quality.train(docs, unlabelled)).collect()
    assert len(scored) == docs.count() and {r.score for r in scored} == {0.5}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert repeated_windows.remove_repeats(none).count() == 0
    assert near_documents.group_documents(none).count() == 0
    assert hilbert_shards.assign_shards(none, ["source", "lang"], ["doc_id"]).count() == 0


def test_pipeline_runs_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = tables.read(spark, folder, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, materialize(stage(spark, kept, folder))
        assert kept.columns == docs.columns and kept.select("doc_id").subtract(before.select("doc_id")).isEmpty(), name
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < kept.count() < docs.count()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}


def test_pipeline_without_labels_rejects_nothing(spark, data_root, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert corpus_pipeline.accept_documents(docs, labels).count() == docs.count()
