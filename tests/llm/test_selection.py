"""Quality rules, hard negatives and spelling variants against plain versions, on rows built here."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdsift.llm import hard_negatives, quality_rules, spelling_variants


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.split()]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "x " * 50, "é#<> €\n\nà b\nà b\n à b", "again and\x0bagain\r\n" * 400]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) for n in (10, 40, 3000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = quality_rules.with_measures(docs).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality_rules.MEASURES) for r in rows] == [plain_measures(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.word == "kept" for r in rows)


def test_allowed_rejections_are_exact_binomial_tests(spark):
    cases = [(n, rate) for n in (1, 90, 400, 2500) for rate in (0.01, 0.05)]
    for n, rate in cases:
        found = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n), rate, F.lit(0.01)).alias("k")).first()["k"]
        at_most = list(itertools.accumulate(math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(min(n, 200) + 1)))
        assert found == sum(p <= 0.01 for p in at_most) - 1
    assert found > 80


def labelled_texts(strata: dict) -> tuple[list, list]:
    """Invented texts: bad ones hold many symbols; some good ones hold a few."""
    docs, labels = [], []
    for stratum, n in strata.items():
        for i in range(n):
            good = i % 4 > 0
            words = [f"w{i}x{k}" + ("" if good and (k or i % 40 > 1) else "#") for k in range(60)]
            labels.append((len(docs), int(good)))
            docs.append((len(docs), " ".join(words), stratum))
    return docs, labels


def test_cutoffs_keep_good_documents_of_each_stratum(spark):
    docs, labels = labelled_texts({"en": 600, None: 600, "rare": 8})
    docs += [(9000, None, "en"), (9001, "short", "new"), (9002, " ".join(f"u{k}#" for k in range(60)), "new")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    table = spark.createDataFrame(labels + [(9000, None), (1, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge(docs, table).collect()}
    assert len(found) == docs.count()
    judged = [(r.lang, r.quality, found[r.doc_id].kept) for r in docs.join(table.distinct(), "doc_id").collect() if r.quality is not None]
    assert all(kept == (quality == 1) for lang, quality, kept in judged if lang != "rare")
    assert all(kept for lang, _, kept in judged if lang == "rare")  # too few labels to show that a cutoff is safe
    assert [found[i].kept for i in (9000, 9001, 9002)] == [False, False, True]
    assert found[0].failed_rules == ["symbols"]


def test_rules_without_labels_or_rows(spark):
    docs, _ = labelled_texts({"en": 20})
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in quality_rules.judge(docs, none).collect())
    assert quality_rules.judge(docs.limit(0), none).count() == 0


def plain_negatives(rows: list[tuple], positives: int = 5, negatives: int = 3) -> list[tuple]:
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for own, label, anchor in known:
        if own % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, other, v in known if i != own and len(v) == len(anchor))
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [(i, n) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p]
            found += [(own, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("anchor_block,row_block,bucket", [(5000, 10_000, 1000), (3, 70, 20)])
def test_negatives_match_all_pairs(spark, monkeypatch, anchor_block, row_block, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6)) * 3
    vectors = [(centres[i % 4] * rng.uniform(0.2, 2) + rng.normal(size=6) * 0.4).tolist() for i in range(400)]
    vectors[60:90] = [vectors[60]] * 30  # copies whose scores tie
    rows = [(i, v, (i // 7) % 3, "x") for i, v in enumerate(vectors)]
    rows += [(450, None, 1, "x"), (451, vectors[0], None, "x"), (452, [math.nan] * 6, 1, "x"), (453, [None] * 6, 1, "x"), (500, [0.0] * 6, 1, "x")]
    rows += [(550 + i, [1.0, float(i)], i % 2, "x") for i in range(6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0, anchor_block=anchor_block, row_block=row_block)
    expected = plain_negatives(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 60
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_coordinate_ranges_rule_out_rows():
    rng = np.random.default_rng(1)
    vectors = np.rint(rng.normal(size=(1000, 5)) * 100)
    bucket = hard_negatives.Bucket(np.arange(1000), np.zeros(1000), vectors, np.linalg.norm(vectors, axis=1))
    anchor = bucket.unit[0]
    found = bucket.candidates(anchor, np.argsort(-np.abs(anchor))[:3], 0.97)
    assert set(np.flatnonzero(bucket.unit @ anchor >= 0.97)) <= set(found.tolist()) and len(found) < 100


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(count: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[word] = best if best and count[best] >= 5 * count[word] else None
    found = []
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, count[word], len(near[word]), count.get(form[word])))
    return sorted(found)


@pytest.mark.parametrize("part_words", [20_000, 5])
def test_variants_match_all_pairs(spark, part_words):
    rng = random.Random(7)
    words = {"".join(rng.choice("aab") for _ in range(rng.randint(1, 8))) for _ in range(250)}
    words |= {"a" * k for k in range(1, 12)} | {"x" * 3000, "x" * 3001, "é" + "x" * 2999, "naïve", "naive"}
    count = {w: 5 ** rng.randint(1, 5) for w in words}
    table = spark.createDataFrame(list(count.items()), "word string, n long")
    expected = plain_variants(count)
    assert spelling_variants.near_words(table, part_words).count() == sum(r[4] > 0 for r in expected)
    if part_words == spelling_variants.PART_WORDS:
        found = spelling_variants.variant_forms(table).collect()
    else:
        near = {r.word: (r.n_near, r.form_n, r.form) for r in spelling_variants.near_words(table, part_words).collect()}
        assert all(near.get(w, (0,))[0] == n for w, _, _, _, n, _ in expected)
        return
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_vocabulary_of_odd_texts(spark):
    texts = [(None, "x"), ("", "x"), ("Straße STRASSE straSSE strasse2strasse", "x"), ("ÉCOLES écoles École's short", "x"), ("b" * 100_000, "x")]
    found = spelling_variants.vocabulary(spark.createDataFrame(texts, "text string, word string"), least_count=1).collect()
    counts = {r.word: r.n for r in found}
    assert counts == {"straße": 1, "strasse": 4, "Écoles": 1, "écoles": 1, "b" * 100_000: 1}
    none = spark.createDataFrame([], "text string")
    assert spelling_variants.spelling_variants(none).count() == 0
