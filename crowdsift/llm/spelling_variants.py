"""Spelling variants: words one edit apart, each pointing to the far more frequent form it varies.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They are found by
composing finite-state machines: an acceptor of the vocabulary, a transducer that makes exactly one edit,
and the acceptor again. Every path that the composition accepts is a near pair.

The composition is cut into parts that tasks enumerate on their own. Near words of at least m letters
each agree in their first or in their last m // 2 letters, so one part holds the words that go through one
state of the acceptor, reached by such a beginning, or by such an end in the acceptor of reversed words. A
part builds its own minimal acceptor, in which words with equal rests share states. Parts of more than
`PART_WORDS` words are cut into blocks, and each block is composed with each other one. What leaves a task
is a count and the most frequent near word of each word, not its pairs.

Defined cases: null texts have no words; case differs only for ASCII letters; equally frequent near words
are chosen between by code-point order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
PART_WORDS = 20_000
HELD_WORDS = 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """`word` and its number of occurrences `n` over all texts; words are maximal runs of `LETTERS`."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = words.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


class Acceptor:
    """The minimal acyclic automaton of some sorted distinct words.

    A state is a number; equal languages have equal numbers, also across acceptors that share `States`.
    """

    def __init__(self, words: list[str], states: States):
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        before = ""
        for word in words:
            shared = 0
            while shared < min(len(before), len(word)) and before[shared] == word[shared]:
                shared += 1
            self._close(path, before, shared, states)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            before = word
        self._close(path, before, 0, states)
        self.start = states.number(*path[0])

    @staticmethod
    def _close(path: list, word: str, depth: int, states: States) -> None:
        """Number the states below `depth` on the last word's path; no later word goes through them."""
        while len(path) > depth + 1:
            state = states.number(*path.pop())
            path[-1][1][word[len(path) - 1]] = state


class States:
    """Numbered states: whether each is final, its arcs by letter, and how many words it accepts."""

    def __init__(self):
        self._known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.size: list[int] = []

    def number(self, final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        found = self._known.setdefault(key, len(self.final))
        if found == len(self.final):
            self.final.append(final)
            self.arcs.append(arcs)
            self.size.append(final + sum(self.size[s] for s in arcs.values()))
        return found

    def steps(self, state: int, place: int) -> Iterator[tuple[str, int, int]]:
        """The letter and target of each arc, with the place of the first word that takes it."""
        place += self.final[state]
        for letter, target in self.arcs[state].items():
            yield letter, target, place
            place += self.size[target]


def one_edit_pairs(states: States, left: int, right: int) -> Iterator[tuple[int, int]]:
    """Places of all words (a, b), of the left and right acceptor, where one replaced or inserted letter turns
    a into b.

    The composed machine is in state (a's state, edited or not, b's state). A letter counts as inserted where
    the words first differ, so every pair has one accepting path.
    """
    final, arcs = states.final, states.arcs
    stack = [(left, 0, right, 0, False)]
    while stack:
        a, i, b, j, edited = stack.pop()
        if edited:
            if a == b:  # equal states accept the same words
                yield from zip(range(i, i + states.size[a]), range(j, j + states.size[a]))
                continue
            if final[a] and final[b]:
                yield i, j
            if len(arcs[a]) == 1 == len(arcs[b]) and arcs[a].keys() != arcs[b].keys():
                continue
            to = {letter: (target, place) for letter, target, place in states.steps(a, i)}
            for letter, target, place in states.steps(b, j):
                if letter in to:
                    stack.append((*to[letter], target, place, True))
            continue
        ahead = list(states.steps(a, i))
        for letter, target, place in states.steps(b, j):
            if final[a] and final[target]:  # b has one more letter at the end
                yield i, place
            after = {x: (s, p) for x, s, p in states.steps(target, place)} if arcs[target] else {}
            for other, state, at in ahead:
                if other == letter:
                    stack.append((state, at, target, place, False))
                else:
                    stack.append((state, at, target, place, True))
                    if other in after:
                        stack.append((state, at, *after[other], True))


def _near_of_part(rows: list[tuple], length: int, mirrored: bool, left_block: int, right_block: int) -> Iterator[tuple]:
    """(word, near word, its n) for all pairs of a part's blocks, where the first word has `length` letters."""
    half = length // 2
    turn = (lambda w: w[::-1]) if mirrored else (lambda w: w)
    left = sorted((turn(w)[half:], w, n) for w, n, block in rows if block == left_block and len(w) == length)
    if not left or len(rows) == 1:
        return
    right = sorted((turn(w)[half:], w, n) for w, n, block in rows if block == right_block)
    states = States()
    starts = [Acceptor([x[0] for x in side], states).start for side in (left, right)]
    for i, j in one_edit_pairs(states, *starts):
        (_, a, n), (_, b, m) = left[i], right[j]
        if mirrored and a[:half] == b[:half]:
            continue  # found among the words that begin alike
        yield a, b, m
        if len(b) > length:  # pairs of equal length are met from both sides
            yield b, a, n


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near-word count and most frequent near word of each word, from rows sorted by part."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: dict[str, tuple[int, int, str]] = {}

    def batch() -> pa.RecordBatch:
        counts, n, form = zip(*found.values()) if found else ((), (), ())
        columns = [pa.array(found.keys(), pa.string()), pa.array(counts, pa.int64()), pa.array(n, pa.int64()), pa.array(form, pa.string())]
        return pa.record_batch(columns, ["word", "n_near", "form_n", "form"])

    for (length, mirrored, _, *blocks), part in groupby(rows, key=lambda row: row[:5]):
        for word, near, n in _near_of_part([row[5:] for row in part], length, mirrored, *blocks):
            count, most, form = found.get(word, (0, 0, ""))
            found[word] = (count + 1, n, near) if (-n, near) < (-most, form) else (count + 1, most, form)
        if len(found) >= HELD_WORDS:
            yield batch()
            found.clear()
    yield batch()


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """For each `word` that has one: `n_near`, how many other words are one edit away, and `form`, the one of
    the largest `form_n`."""
    length = F.length("word")
    lengths = F.explode(F.array(length, length - 1)).alias("length")  # as the shorter and as the longer word
    ends = F.explode(F.array(F.lit(False), F.lit(True))).alias("mirrored")
    half = F.expr("length div 2")
    parts = words.select("word", "n", lengths).select("*", ends).where("length > 0").withColumn(
        "part", F.when(F.col("mirrored"), F.reverse(F.right("word", half))).otherwise(F.left("word", half))
    )
    keys = ["length", "mirrored", "part"]
    large = parts.groupBy(*keys).agg(F.ceil(F.count("*") / part_words).cast("int").alias("blocks")).where("blocks > 1")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    sides = lambda left, right: F.struct(F.col(left).alias("left"), F.col(right).alias("right"))
    cells = (
        parts.join(large, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.hash("word"), "blocks"))
        .withColumn("other", F.explode(every))
        .withColumn("cell", F.explode(F.array_distinct(F.array(sides("block", "other"), sides("other", "block")))))
        .select(*keys, "cell.*", "word", "n", "block")
    )
    cell = [*keys, "left", "right"]
    found = cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        _near_words, "word string, n_near long, form_n long, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """`word` and `root` for all rows (`word`, `form`), where forms never lead back: the word that following
    forms ends at. Each round doubles the steps taken."""
    current = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ))
        current = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return current


def variant_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """One row per row (`word`, `n`) of a vocabulary: `form`, the most frequent near word if it occurs at least
    `times` times as often (else null), `root`, the word that following forms leads to, `n`, `n_near` and
    `form_n`."""
    words = materialize(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left").withColumn("varies", F.col("form_n") >= times * F.col("n"))
    near = materialize(near.select(
        "word", F.when(F.col("varies"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("varies"), F.col("form_n")).alias("form_n"),
    ))
    roots = with_roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of at least 6 letters that the documents hold 5 times or more."""
    return variant_forms(vocabulary(docs))
