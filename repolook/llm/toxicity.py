"""Toxicity scores from two class-conditional Kneser-Ney models.

Labelled documents give, for every word, in how many toxic and ordinary documents it
occurs.  From these counts each class has a character model of order `ORDERS[0]` with
absolute discounting.  What the discount frees goes to lower orders that both classes
share and that count distinct words, as Kneser-Ney smoothing does; so a rare expression
looks alike to both, and only well-attested ones, or new ones that share a stem with
them, tell the classes apart.

A word's value is the difference of the two log-likelihoods over its length.  A document
is judged by its most toxic words and by its mean, since a long text stays toxic however
much ordinary text surrounds an insult.  A logistic curve, fitted on labelled documents
that the models have not counted, turns this into a score from 0 to 1.

Every labelled document is either counted or, for a bounded number, used to fit the curve.
Counts live in hashed tables sized by the n-grams they hold.  What no class has seen more
often than the discount has no weight of its own and is left out, so that rare strings,
which keep coming with more text, do not fill the tables sent to every task.

Defined cases: null and empty texts, and texts without letters, have no word and get the
score of a text whose words say nothing; rows with null labels teach nothing; equal
training texts count once; without toxic or ordinary examples every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.common import fold, map_batches, read, slices, texts, written
from repolook.session import ship_package

#: Characters predicted together with their context: class-conditional first, then shared.
ORDERS = (5, 3, 1)
DISCOUNTS = (3.0, 0.75, 0.0)
#: Fewest hashed buckets of each order, as powers of two: some 25 MB in all.
BUCKET_BITS = (20, 16, 10)
#: The class-conditional order needs counts of either class, the shared ones those of distinct words.
KINDS = (("toxic", "ordinary"), ("types",), ("types",))
TOP_WORDS = 3
CACHED = 500_000
MOST_LABELS = 40_000
NOT_LETTERS = re.compile(r"[\W\d_]+")
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def word_of(chunk: str) -> str:
    return NOT_LETTERS.sub("", chunk.lower())


def grams(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """For every predicted character: its word's number, and per order the hashes of gram and context."""
    lead = max(ORDERS) - 1
    codes = np.frombuffer("".join("\x01" * lead + w + "\x02" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(owner)) + (owner + 1) * lead
    found = []
    for n in ORDERS:
        context = np.full(len(place), n, np.uint64)
        for back in range(1, n):
            context += (codes[place - back] + np.uint64(1)) * _PRIMES[back]
        gram = context * _PRIMES[1] + codes[place] * _PRIMES[0]
        found.append(tuple((x ^ (x >> np.uint64(31))) * _PRIMES[2] for x in (gram, context)))
    return owner, found


def buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    """Places of hashes in a table whose size is a power of two."""
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


class ToxicityModel:
    """`counts[order]` and `contexts[order]` are hashed tables; `curve` holds the logistic weights."""

    def __init__(self, counts: list[np.ndarray], contexts: list[np.ndarray], curve: np.ndarray | None = None):
        self.counts, self.contexts, self.curve = counts, contexts, curve

    def word_values(self, words: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per character of each word."""
        owner, found = grams(words)
        shared = np.full(len(owner), 1e-4)
        for i in range(len(ORDERS) - 1, 0, -1):
            shared = self._smoothed(i, 0, *found[i], shared)
        gap = np.log(self._smoothed(0, 0, *found[0], shared)) - np.log(self._smoothed(0, 1, *found[0], shared))
        return np.bincount(owner, gap, len(words)) / np.bincount(owner, minlength=len(words))

    def _smoothed(self, i: int, kind: int, gram: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
        gram, context = buckets(gram, len(self.counts[i])), buckets(context, len(self.contexts[i]))
        total = self.contexts[i][context, kind]
        safe = np.maximum(total, 1e-9)
        kept = np.where(total > 0, np.maximum(self.counts[i][gram, kind] - DISCOUNTS[i], 0) / safe, 0.0)
        freed = np.where(total > 0, self.contexts[i][context, kind + len(KINDS[i])] / safe, 1.0)
        return np.minimum(kept, 1.0) + np.maximum(freed, 1e-3) * lower


class Judge:
    """Features of texts, remembering the values of recent words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.values = model, {}

    def features(self, many: list[str]) -> np.ndarray:
        if len(self.values) > CACHED:
            self.values = {}
        values, chunks = self.values, [t.split() for t in many]
        new = list({c for cs in chunks for c in cs if c not in values})
        words = [word_of(c) for c in new]
        known = [i for i, w in enumerate(words) if w]
        values.update(dict.fromkeys(new, 0.0))
        if known:
            values.update(zip([new[i] for i in known], self.model.word_values([words[i] for i in known]).tolist()))
        out = np.zeros((len(many), 4))
        for row, cs in zip(out, chunks):
            if cs:
                found = np.fromiter(map(values.__getitem__, cs), np.float64, len(cs))
                top = np.sort(np.partition(found, -TOP_WORDS)[-TOP_WORDS:]) if len(found) > TOP_WORDS else np.sort(found)
                row[:] = top[-1], top.sum() / TOP_WORDS, found.mean(), np.log(len(found)) / 10
        return out

    def scores(self, many: list[str]) -> np.ndarray:
        if self.model.curve is None:
            return np.zeros(len(many))
        return 1 / (1 + np.exp(-np.clip(self.features(many) @ self.model.curve[1:] + self.model.curve[0], -50, 50)))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    x, w = np.hstack([np.ones((len(features), 1)), features]), np.zeros(features.shape[1] + 1)
    ridge = np.diag([1e-6] + [1e-2] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return w


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2048):
        counts = (Counter(), Counter())
        for text, toxic in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
            counts[toxic].update({word_of(c) for c in set(text.split())})
        words = [w for w in counts[0].keys() | counts[1].keys() if w]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                          "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
                                          "ordinary": pa.array([counts[0][w] for w in words], pa.int64())})


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 50_000):
        owner, found = grams(batch.column(0).to_pylist())
        toxic, ordinary = (np.asarray(batch.column(i))[owner] for i in (1, 2))
        for i, (gram, context) in enumerate(found):
            seen, first, at = np.unique(gram, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(np.full(len(seen), i), pa.int32()), "gram": pa.array(seen.view(np.int64)),
                "context": pa.array(context[first].view(np.int64)),
                "toxic": pa.array(np.bincount(at, toxic)), "ordinary": pa.array(np.bincount(at, ordinary)),
                "types": pa.array(np.bincount(at).astype(np.float64))})


def _tables(rows: DataFrame, hashed: str, prefixes: tuple[str, ...]) -> list[np.ndarray]:
    """One hashed table per order, at most a quarter full, with a column for each prefix and kind of count."""
    tables = []
    for i, kinds in enumerate(KINDS):
        columns = [prefix + kind for prefix in prefixes for kind in kinds]
        found = rows.where(F.col("i") == i).select(hashed, *columns).toArrow()
        size = 1 << max(BUCKET_BITS[i], (4 * found.num_rows).bit_length())
        at = buckets(found[hashed].to_numpy().view(np.uint64), size)
        tables.append(np.stack([np.bincount(at, found[c].to_numpy(), size).astype(np.float32) for c in columns], axis=1))
    return tables


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        most_labels: int = MOST_LABELS) -> ToxicityModel:
    """Learn from all labelled documents.

    A fifth of them, but at most about `most_labels`, chosen by a hash of `key`, fit the
    logistic curve; all others are counted in the models.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    content = rows.select("key", F.xxhash64("text").alias("content")).join(known.hint("merge"), "key").groupBy("content").agg(
        F.min(F.struct("key", "toxic")).alias("first")).select("first.*")
    content = written(content, "toxicity-labels")
    share = min(1.0, 5 * most_labels / max(1, content.count()))
    counted = ((F.pmod(F.xxhash64(F.lit("curve"), "key"), F.lit(5)) > 0)
               | (F.pmod(F.xxhash64("key"), F.lit(1_000_000)) >= share * 1_000_000))
    # Labels grow with the texts, so they are shuffled to them, never sent to every task.
    words = map_batches(rows.join(content.where(counted).hint("merge"), "key").select("text", "toxic"), _word_counts,
                        "word string, toxic long, ordinary long")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    kinds = ["toxic", "ordinary", "types"]
    pairs = written(map_batches(words, _gram_counts, "i int, gram long, context long, toxic double, ordinary double, types double")
                    .groupBy("i", "gram", "context").agg(*[F.sum(c).alias(c) for c in kinds]), "grams")
    discount = F.element_at(F.array(*map(F.lit, DISCOUNTS)), F.col("i") + 1)
    sums = [F.sum(c).alias(c) for c in kinds]
    freed = [F.sum(F.least(F.col(c), discount)).alias(f"freed_{c}") for c in kinds]

    def weighty(more: Callable[[str], Column]) -> Column:
        """Whether `more` holds for a kind of count that the order uses."""
        return F.when(F.col("i") == 0, more("toxic") | more("ordinary")).otherwise(more("types"))

    counts = _tables(pairs.where(weighty(lambda c: F.col(c) > discount)), "gram", ("",))
    contexts = _tables(pairs.groupBy("i", "context").agg(*sums, *freed).where(weighty(lambda c: F.col(c) > F.col(f"freed_{c}"))),
                       "context", ("", "freed_"))
    model = ToxicityModel(counts, contexts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"x": pa.array(judge.features(texts(batch.column(0))).tolist(), pa.list_(pa.float64())),
                                              "toxic": batch.column(1)})

    fitted = rows.join(F.broadcast(content.where(~counted)), "key")
    seen = map_batches(fitted.select("text", "toxic"), measure, "x array<double>, toxic int").collect()
    y = np.array([r["toxic"] for r in seen], np.float64)
    if 0 < y.sum() < len(y):
        model.curve = fit_curve(np.array([r["x"] for r in seen]), y)
    return model


def score(model: ToxicityModel, spark: SparkSession, text: Column) -> Column:
    """A toxicity score from 0 to 1 for a text column."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def judge_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = Judge(shared.value)
        for column in batches:
            parts = [judge.scores(texts(column.slice(i, 512))) for i in range(0, len(column), 512)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(judge_all, "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from learning."""
    docs, held_out = read(spark, tables_dir, "documents"), fold("doc_id", 5) == 0
    model = fit(docs, read(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(model, spark, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
