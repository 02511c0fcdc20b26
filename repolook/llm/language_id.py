"""Language identification by known words, backing off to character n-grams.

Training counts words and character n-grams per language over a bounded,
hash-chosen sample of labelled documents.  Prediction adds up, for every word of
a whole text, its log frequency in each language.  A word that no language
lists is scored by the longest known n-gram ending at each of its characters,
falling back from `MAX_GRAM` characters to one.

Defined cases: a null text, or one without any letter, is `und` with score 0; so
is every text when there is nothing to learn from.  Labelled rows with null text
or language teach nothing.  Ties go to the language with more documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolook.llm.common import fold, read
from repolook.session import ship_package

UNKNOWN = "und"
MAX_GRAM = 5
LETTERS = re.compile(r"[^\W\d_]+")
CACHE_BYTES = 64 << 20


class LanguageModel:
    """Log frequencies of words and n-grams, one row of `table` per entry and one column per language."""

    def __init__(self, languages: list[str], counts: dict[tuple[str, int], list[float]], totals: np.ndarray):
        self.languages = languages
        self.known = {key: i for i, key in enumerate(counts)}
        seen = np.array(list(counts.values()), dtype=np.float64).reshape(len(counts), len(languages))
        order = np.array([n for _, n in counts], dtype=np.int64)
        scored = np.log((seen + 0.5) / (totals[order] + 1.0)) if counts else seen
        self.table = np.vstack([scored, np.log(0.5 / (totals[1] + 1.0))]).astype(np.float32)

    def word(self, word: str) -> np.ndarray:
        """Log likelihood of one lower-case word in every language."""
        known = self.known
        i = known.get((word, 0))
        if i is not None:
            return self.table[i]
        padded, found = f"^{word}$", []
        for end in range(2, len(padded) + 1):
            for n in range(min(MAX_GRAM, end), 0, -1):
                i = known.get((padded[end - n:end], n))
                if i is not None:
                    found.append(i)
                    break
            else:
                found.append(-1)
        return self.table[found].mean(axis=0)


class Predictor:
    """Applies a model to texts, remembering the scores of recent chunks between blanks."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.room = max(1000, CACHE_BYTES // (4 * max(1, len(model.languages))))
        self.clear()

    def clear(self) -> None:
        self.held = 0
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages) + 1), dtype=np.float32)

    def add(self, chunk: str) -> int:
        row = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        # Signs such as ½, ② and Ⅷ are numbers, not letters.
        words = [w for w in LETTERS.findall(chunk.lower()) if not w.isnumeric()]
        for word in words:
            self.scores[row, :-1] += self.model.word(word)
        self.scores[row, -1] = len(words)
        self.rows[chunk] = row
        self.held += len(chunk) + 100
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        if not text or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.rows) > self.room or self.held > CACHE_BYTES:
            self.clear()
        rows, add = self.rows, self.add
        found = [rows[c] if c in rows else add(c) for c in text.split()]
        total = self.scores[found].sum(axis=0, dtype=np.float64)
        if not total[-1]:
            return UNKNOWN, 0.0
        best = int(total[:-1].argmax())
        return self.model.languages[best], float(1.0 / np.exp(total[:-1] - total[best]).sum())


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        docs_per_language: int = 1000, words_per_language: int = 30_000,
        grams_per_language: int = 30_000, max_languages: int = 1000) -> LanguageModel:
    """Learn from about `docs_per_language` documents of each language, chosen by a hash of `key`.

    Only the `max_languages` most frequent languages are learned, so junk labels do no harm.  The model
    holds at most `words_per_language + grams_per_language` entries per language, so it can be sent to every task.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], {}, np.zeros((MAX_GRAM + 1, 0)))
    languages = [r["lang"] for r in sizes]
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("gram"))
             .where("gram != ''").groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")))
    padded = F.concat(F.lit("^"), "gram", F.lit("$"))
    grams = words.select("lang", "n", padded.alias("gram"), F.explode(F.sequence(F.lit(1), F.lit(MAX_GRAM))).alias("size"))
    grams = grams.where(F.length("gram") >= F.col("size")).select(
        "lang", "n", "size", F.explode(F.expr("transform(sequence(1, length(gram) - size + 1), i -> substring(gram, i, size))")).alias("gram"))
    counts = words.withColumn("size", F.lit(0)).unionByName(
        grams.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))
    kind = Window.partitionBy("lang", F.col("size") > 0)
    kept = (counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang", "size")))
            .withColumn("place", F.row_number().over(kind.orderBy(F.desc("n"), "gram")))
            .where(F.col("place") <= F.when(F.col("size") > 0, grams_per_language).otherwise(words_per_language)))
    column = {name: i for i, name in enumerate(languages)}
    totals = np.zeros((MAX_GRAM + 1, len(languages)))
    table: dict[tuple[str, int], list[float]] = {}
    for r in kept.select("lang", "gram", "size", "n", "total").toLocalIterator():
        table.setdefault((r["gram"], r["size"]), [0.0] * len(languages))[column[r["lang"]]] = r["n"]
        totals[r["size"], column[r["lang"]]] = r["total"]
    return LanguageModel(languages, table, totals)


def predict(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """A struct column `(lang, score)` for a text column."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = Predictor(shared.value)
        for column in batches:
            out = [predictor(t.as_py()) for t in column]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in out], pa.string()), pa.array([y for _, y in out], pa.float64())], fields=list(kind))

    return F.arrow_udf(score, "lang string, score double")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; three quarters of the labelled ones teach, the rest are held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    found = predict(model, spark, F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
