"""Token counts of whole texts, by lookup in two tiers instead of encoding everything.

The pieces of the tokenizer never run over the start of a run of blanks, so a
text's count is the sum over its words (each with the blanks before it).  A first
pass finds the corpus's frequent words: every task counts all its words in bounded
memory and passes on its leaders only.  Their lengths form a table of bounded size
that is sent to every task.  The second pass looks words up there, then in a cache of
its own, and encodes what is in neither.  No word is ever shuffled in bulk.

Defined cases: a null or empty text has 0 bytes and 0 tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.common import map_batches, read, slices, texts, tokenizer_path
from repolook.session import ship_package

FREQUENT = 50_000
LEADERS_PER_TASK = 5_000
CACHED = 1_000_000
WORD = re.compile(r" +[^ ]*")


def words(text: str) -> list[str]:
    """The words of a text, without the first blank before each (the tokenizer adds one itself)."""
    if not text:
        return []
    if "▁" in text:  # the tokenizer's own sign for a blank
        text = text.replace("▁", " ")
    if text[0] == " " or "  " in text:
        return [w[1:] for w in WORD.findall(" " + text)]
    return text.split(" ")


def count_words(batches: Iterator[pa.RecordBatch], leaders: int) -> Counter[str]:
    """How often the words of a text column occur, in bounded memory that is meant for `leaders` words."""
    # Rare words are forgotten whenever memory fills up.
    counts: Counter[str] = Counter()
    for batch in slices(batches):
        for t in texts(batch.column(0)):
            counts.update(words(t))
        if len(counts) > max(20 * LEADERS_PER_TASK, 10 * leaders):
            counts = Counter(dict(counts.most_common(2 * leaders)))
    return counts


def frequent_words(docs: DataFrame, text: str = "text", size: int = FREQUENT,
                   per_task: int = LEADERS_PER_TASK) -> list[str]:
    """Up to `size` of the most frequent words, found among the `per_task` leaders of every task."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_words(batches, per_task)
        top = [(w, n) for w, n in counts.most_common(per_task) if n > 1]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    leaders = map_batches(docs.select(text), lead, "word string, n long")
    top = leaders.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


class Lengths(dict):
    """Tokens per word: the frequent table first, then words met before, then the tokenizer."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.encode = frequent, sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self[""] = 1

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED + len(self.frequent):
            self.clear()
            self.update(self.frequent)
            self[""] = 1
        self[word] = n = len(self.encode(word))
        return n


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> Column:
    """A column with the token count of `docs`' text column under the SentencePiece model at `model_path`."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    found = frequent_words(docs, text)
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    shared = spark.sparkContext.broadcast((model, {w: len(e) for w, e in zip(found, encode(found)) if w}))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = Lengths(*shared.value)
        for column in batches:
            yield pa.array([sum(map(lengths.__getitem__, words(t.as_py() or ""))) for t in column], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = read(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(docs, tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
