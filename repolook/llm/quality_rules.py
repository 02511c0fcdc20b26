"""Quality rules whose cutoffs are proven on labelled documents, in DataFrame operations only.

A rule rejects a document when one of its traits (symbols per word, share of
repeated words, ...) exceeds a cutoff.  Labelled documents of good quality
measure how often a cutoff would wrongly reject.  For every trait and stratum,
cutoffs are tried from the mildest to the strictest, and the strictest one is
taken up to which every exact binomial test shows a false-rejection rate below
`max_false_rejection`.  Trying them in this fixed order needs no correction over
the cutoffs; the error level is divided over all traits and strata (Bonferroni),
so with probability `1 - error` no rule of any stratum exceeds its limit.  A
stratum with too few labels to prove anything rejects nothing.

Defined cases: null text has no words; documents without a stratum value form
one of their own; rows without a quality label prove nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.common import read, written

#: ASCII white space, the only separators of words.
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Traits and their cutoffs, from the mildest to the strictest.
CUTOFFS: dict[str, list[float]] = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_word_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2],
    "repeated_lines_per_word": [0.1, 0.08, 0.06, 0.05, 0.04, 0.03],
    "chars_per_word": [40.0, 30.0, 25.0, 20.0, 15.0, 12.0],
}

#: Stands for all strata that are too rare for cutoffs of their own.
OTHERS = "(others)"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the five counts of `COUNTS`; every other column is kept.

    Repeated words lie in a three-word window that occurs at least twice.  Windows are
    sorted by their 64-bit hash, each with its position, so equal ones become neighbours.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        df.withColumn("_words", F.filter(F.split(whole, f"{BLANK}+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.expr(
            "transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),"
            " (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)))"))
        .withColumn("_sorted", F.expr("sort_array(transform(_windows, (h, i) -> struct(h, i)))"))
        .withColumn("_twice", F.expr("""transform(
            filter(_sorted, (s, i) -> get(_sorted, i - 1).h = s.h or get(_sorted, i + 1).h = s.h), s -> s.i)"""))
        .withColumn("n_repeat_words", F.expr(
            "size(array_distinct(concat(_twice, transform(_twice, p -> p + 1), transform(_twice, p -> p + 2))))").cast("long"))
        .drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_twice")
    )


def base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def traits() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def binomial_tail(rejected: int, n: int, rate: float) -> float:
    """P(X <= rejected) for X ~ Binomial(n, rate): the exact p-value of "the true rate is at least `rate`"."""
    if n == 0:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
           + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(rejected + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def choose_cutoffs(good: DataFrame, stratum: str, max_false_rejection: float = 0.01, error: float = 0.05,
                   max_strata: int = 100) -> dict[str | None, dict[str, float]]:
    """Cutoffs per stratum, proven on `good`: counted documents that must not be rejected.

    The `max_strata` most frequent strata have cutoffs of their own; all others share those of `OTHERS`.
    """
    tests = [F.count_if(value > cutoff).alias(f"{name}|{i}")
             for name, value in traits().items() for i, cutoff in enumerate(CUTOFFS[name])]
    counts = [F.count(F.lit(1)).alias("n"), *tests]
    seen = [r.asDict() for r in good.groupBy(stratum).agg(*counts).orderBy(F.desc("n"), stratum).limit(max_strata).collect()]
    if len(seen) == max_strata:
        # Counts add up, so what the frequent strata leave of the whole is one stratum more.
        rest = good.agg(*counts).first().asDict()
        seen.append({stratum: OTHERS} | {c: n - sum(r[c] for r in seen) for c, n in rest.items()})
    chosen: dict[str | None, dict[str, float]] = defaultdict(dict)
    for row in seen:
        for name, cutoffs in CUTOFFS.items():
            for i, cutoff in enumerate(cutoffs):
                rejected = row[f"{name}|{i}"]
                # At the limit or above it nothing is proven, and the exact sum would be long.
                if (rejected >= max_false_rejection * row["n"]
                        or binomial_tail(rejected, row["n"], max_false_rejection) > error / (len(seen) * len(CUTOFFS))):
                    break
                chosen[row[stratum]][name] = cutoff
        chosen[row[stratum]]  # a stratum without a proven cutoff still is one of its own
    return dict(chosen)


def breaks_rule(cutoffs: dict[str | None, dict[str, float]], stratum: str) -> Column:
    value = traits()

    def rule(rules: dict[str, float]) -> Column:
        return reduce(or_, (value[trait] > cutoff for trait, cutoff in rules.items()), F.lit(False))

    broken, own = F.lit(False), F.lit(False)
    for name, rules in cutoffs.items():
        if name != OTHERS:
            here = F.col(stratum).eqNullSafe(F.lit(name))
            broken, own = broken | (here & rule(rules)), own | here
    return broken | (~own & rule(cutoffs.get(OTHERS, {})))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """Per document: key, stratum, the counts, `base_failed` and `kept`.

    The counts are written once; the proof and the verdicts both read that narrow table.
    """
    counted = written(with_counts(docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"),
                                              F.col(text).alias("text"))).drop("text"), "quality-counts")
    good = labels.where("quality = 1").select(F.col(key).alias("key")).distinct()
    cutoffs = choose_cutoffs(counted.where(~base_failed()).join(good, "key", "left_semi"), "stratum",
                             max_false_rejection, error)
    return (counted.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~breaks_rule(cutoffs, "stratum"))
            .withColumnsRenamed({"key": key, "stratum": stratum}))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document; at most 1 % of good documents of a language are lost to a rule."""
    return judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept")
