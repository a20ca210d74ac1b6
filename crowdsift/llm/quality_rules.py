"""Text rules that keep or reject documents, with cutoffs that rarely reject a good one.

Every text gets plain counts: words, symbols, repeated lines and repeated word windows. Fixed limits
reject the hopeless ones first (`base_failed`). For the others, each rule of `RULES` compares a ratio of
these counts with a cutoff, which labelled documents choose for each stratum (language, by default):

1. Ratios are cut into steps that don't depend on the data, and the good and bad documents beyond each
   possible cutoff are counted.
2. A cutoff is safe if the exact binomial test shows that the rule rejects at most `RISK` / number of
   rules of the stratum's good documents. The tests of all strata and rules together err with a
   probability of at most `ERROR` (Bonferroni). Within a rule, cutoffs are tested from the most lenient
   on, and stricter ones only reject more, so they need no further correction.
3. Of the safe cutoffs, the one that rejects the most bad documents is taken, where a good document lost
   weighs as much as `GOOD_WEIGHT` bad ones. If none gains anything, the rule isn't applied.

So in each stratum, at most `RISK` of the good documents that pass the fixed limits are rejected. A
stratum with too few labels to show that keeps all of them.

Everything is a DataFrame expression. Texts are read once, no shuffle moves them, and work on a text of n
words grows with n log n.

Defined cases: a null or blank text has counts of 0 and fails the fixed limits; a null stratum is a
stratum of its own; null labels count for nothing, and of several labels of one id the smallest does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.session import materialize

RISK = 0.05
ERROR = 0.1
GOOD_WEIGHT = 10
MOST_STEPS = 400
SPACE = r"[\x09-\x0D\x20]"
WORD = r"[^\x09-\x0D\x20]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Ratio of two counts and the width of its steps; higher ratios are worse.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.01),
    "long_words": ("word_chars", "n_words", 0.25),
    "repeated_words": ("n_repeat_words", "n_words", 0.02),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """How many words the 3-word windows cover whose hash occurs more than once."""

    def repeated(windows: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(windows, i)["hash"]
        return F.filter(windows, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))

    placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    starts = F.sort_array(F.transform(_let(F.sort_array(placed), repeated), lambda x: x["at"]))
    return _let(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.get(s, i + 1) - x, F.lit(3))), F.lit(0), lambda total, x: total + x
    ))


def _repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that the text holds twice or more."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))


def with_measures(docs: DataFrame) -> DataFrame:
    """The same rows with the columns `MEASURES` and `base_failed`."""
    text = F.coalesce("text", F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = docs.withColumns({
        "_words": _let(F.array_remove(F.split(text, f"{SPACE}+"), ""), of_words),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    counts = counts.withColumns({c: F.col("_words")[c] for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


def _step(rule: str) -> Column:
    """The step that a document's ratio falls into."""
    part, whole, width = RULES[rule]
    ratio = F.col(part) / F.greatest(whole, F.lit(1))
    return F.least(F.floor(ratio / width), F.lit(MOST_STEPS)).cast("int")


def allowed_rejections(n: Column, rate: float, error: Column) -> Column:
    """The most rejections among n good documents that still show a rejection rate below `rate`.

    It is the largest k for which a binomial variable of n trials at `rate` is at most k with a probability
    of at most `error`, or -1 if there is none. The probabilities are added up from k = 0 on.
    """
    start = F.struct((n * F.log1p(F.lit(-rate))).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def add(state: Column, k: Column) -> Column:
        total = state["sum"] + F.exp(state["log"])
        following = state["log"] + F.log(F.greatest(n - k, F.lit(1e-300)) / (k + 1) * (rate / (1 - rate)))
        return F.struct(following.alias("log"), total.alias("sum"), F.when(total <= error, k).otherwise(state["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate)), start, add)["k"]


def cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", target: str = "quality") -> DataFrame:
    """The chosen cutoffs: `stratum`, `rule`, `cutoff` (the last step that is kept), and how many of the
    `n_good` good and `n_bad` bad labelled documents lie beyond it.

    `measured` has the columns of `with_measures`; in `labels`, 1 marks a good document and 0 a bad one.
    """
    known = labels.where(F.col(target).isin(0, 1)).groupBy("doc_id").agg(F.min(target).alias("_good"))
    steps = F.explode(F.create_map(*[x for rule in RULES for x in (F.lit(rule), _step(rule))])).alias("rule", "step")
    counts = (
        measured.where("NOT base_failed").join(known, "doc_id").select(F.col(stratum).alias("stratum"), "_good", steps)
        .groupBy("stratum", "rule", "step").agg(F.sum("_good").alias("good"), F.sum(1 - F.col("_good")).alias("bad"))
    )
    counts = materialize(counts)
    tests = len(RULES) * max(1, counts.select("stratum").distinct().count())
    every = Window.partitionBy("stratum", "rule")
    higher = every.orderBy(F.desc("step"))
    beyond = higher.rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        "stratum", "rule",
        F.coalesce(F.lag("step").over(higher) - 1, "step").alias("cutoff"),  # the most lenient one with these counts
        *[F.coalesce(F.sum(c).over(beyond), F.lit(0)).alias(f"{c}_rejected") for c in ("good", "bad")],
        *[F.sum(c).over(every).alias(f"n_{c}") for c in ("good", "bad")],
    )
    strata = ranked.groupBy("stratum").agg(F.max("n_good").alias("n"))
    most = allowed_rejections(F.col("n"), RISK / len(RULES), F.lit(ERROR / tests))
    safe = ranked.join(
        strata.select(F.col("stratum").alias("_stratum"), most.alias("most")), F.col("stratum").eqNullSafe(F.col("_stratum"))
    ).where("good_rejected <= most")
    gain = F.col("bad_rejected") / F.greatest("n_bad", F.lit(1)) - GOOD_WEIGHT * F.col("good_rejected") / F.col("n_good")
    best = safe.withColumn("gain", gain).where("gain > 0").withColumn(
        "place", F.row_number().over(every.orderBy(F.desc("gain"), F.desc("cutoff")))
    )
    return best.where("place = 1").select(*ranked.columns)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", target: str = "quality") -> DataFrame:
    """One row per document: `doc_id`, the measures, `base_failed`, `kept`, and `failed_rules`, the rules
    that reject it."""
    measured = materialize(with_measures(docs.select("doc_id", "text", F.col(stratum).alias("stratum"))).drop("text"))
    chosen = cutoffs(measured, labels, "stratum", target).groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    judged = measured.join(materialize(chosen), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    failed = F.array_compact(F.array(*[F.when(_step(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]))
    return judged.select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules")
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict, with cutoffs chosen for each language."""
    return judge(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
