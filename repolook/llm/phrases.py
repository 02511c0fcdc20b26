"""Fixed phrases of a corpus: words that follow each other far more often than chance would have it.

Words are numbered per language, and n-grams of their ids are counted in counting quotient
filters: every task merges its own, cuts them by quotient, and the pieces of one range
are merged across tasks.  A word or pair below the minimum count cannot be part of a
phrase that reaches it.  So rare words get no id, and longer n-grams are counted only
where all their pairs may be frequent, by a bitmap of fixed size.

The ids of at most `SHARED_WORDS` words are sent to all tasks, the most frequent first; if there
are more, documents get the ids of their other words by a join.

Defined cases: a null or empty text has no words; a null language is `und`; repeated documents
each count; without phrases there are no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolook.llm import ngram_filter as nf
from repolook.llm.common import map_batches, read, shared_from, slices, written

LONGEST = 5
SHARED_WORDS = 500_000
WORDS_AT_ONCE = 1 << 20
HELD_NGRAMS = 1 << 21
NGRAMS_PER_PART = 1 << 21
MARK_BITS = 26
ID_BUCKETS = 64
BREAK = b"\n"
# A to Z in lower case; the signs .,;:!? and line ends (10 to 13) break phrases; a tab is a blank.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def words(text: bytes | None) -> list[bytes]:
    """The words of a text, with `BREAK` where a phrase cannot go on."""
    return [w for w in (text or b"").translate(FOLD).replace(b"\n", b" \n ").split(b" ") if w]


def count_words(docs: DataFrame) -> DataFrame:
    """Per `lang` and `word`, its occurrences `n`; a null word has those of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                found.pop(BREAK, None)
                names, n = [None, *found], [found.total(), *found.values()]
                for i in range(0, len(n), 1 << 16):
                    part = slice(i, i + (1 << 16))
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n[part]), "word": pa.array(names[part], pa.binary()).cast(pa.string()),
                                                      "n": pa.array(n[part], pa.int64())})
            held.clear()

        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, Counter()).update(words(text))
            if sum(map(len, held.values())) > WORDS_AT_ONCE:
                yield from flush()
        yield from flush()

    return map_batches(docs.select("lang", "text"), count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(frequent: DataFrame) -> DataFrame:
    """Add `id` from 1, unique in its language and hardly above the number of words."""
    return (frequent.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(ID_BUCKETS)))
            .withColumn("id", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("word")) * ID_BUCKETS - F.col("bucket"))
            .drop("bucket"))


def with_other_ids(docs: DataFrame, others: DataFrame, shared) -> DataFrame:
    """Give every document `other`, the ids of those of its words that are in `others`."""
    docs = written(docs.withColumn("row", F.monotonically_increasing_id()), "phrase-texts")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            out = [(row, lang, w) for lang, text, row in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "row")))
                   for w in set(words(text)).difference(shared.value.get(lang, ()), (BREAK,))]
            yield pa.RecordBatch.from_pydict({"row": pa.array([r for r, _, _ in out], pa.int64()), "lang": pa.array([x for _, x, _ in out], pa.string()),
                                              "word": pa.array([w for _, _, w in out], pa.binary()).cast(pa.string())})

    ids = (map_batches(docs, distinct, "row long, lang string, word string").join(others, ["lang", "word"])
           .groupBy("row").agg(F.collect_list("word").alias("other_words"), F.collect_list("id").alias("other_ids")))
    return docs.join(ids, "row", "left").select("lang", "text", "other_words", "other_ids")


def count_ngrams(docs: DataFrame, sizes: list[int], bits: int, part_bits: int, least: int, shared, marks=None) -> DataFrame:
    """N-grams of numbered words that come up `least` times or more: `lang`, `ids`, `n` and, for pairs, `mark`.

    With `marks`, only n-grams whose every pair is marked are counted.
    """
    shapes = {n: nf.Shape(n, bits) for n in sizes}
    part_bits = min(part_bits, *(s.widths()[0] for s in shapes.values()))

    def mark(lang: str, pairs: list[np.ndarray]) -> np.ndarray:
        width = 2 * bits
        return (pairs[0] >> np.uint64(max(width - MARK_BITS, 0))) ^ np.uint64(crc32(lang.encode()) >> (32 - min(MARK_BITS, width)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held: dict[tuple[str, int], tuple[list[np.ndarray], np.ndarray]] = {}
        marked = None if marks is None else marks.value

        def digest() -> None:
            for lang, parts in waiting.items():
                x = np.concatenate(parts)
                real = x > 0
                pair = real[:-1] & real[1:]
                if marked is not None:
                    at = np.flatnonzero(pair)
                    slot = mark(lang, nf.pack([x[at], x[at + 1]], nf.Shape(2, bits)))
                    pair[at] = marked[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0
                for n, shape in shapes.items():
                    at = np.flatnonzero(np.logical_and.reduce([pair[i:len(pair) - n + 2 + i] for i in range(n - 1)])) if len(x) >= n else []
                    if len(at):
                        new = nf.counted(nf.pack([x[at + i] for i in range(n)], shape))
                        held[lang, n] = nf.merged([new, *([held[lang, n]] if (lang, n) in held else [])])
            waiting.clear()

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, n), (numbers, times) in held.items():
                parts = (numbers[0] >> np.uint64(shapes[n].widths()[0] - part_bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(parts, prepend=-1))
                rows = []
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)]):
                    part = int(parts[a])
                    rows.append({"lang": lang, "size": n, "part": part, **nf.encode([k[a:b] for k in numbers], times[a:b], shapes[n], part, part_bits)})
                    if len(rows) == 64:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)
            held.clear()

        size = 0
        for batch in slices(batches):
            others = [batch.column(i).to_pylist() for i in (2, 3)] if batch.num_columns > 2 else [[None] * batch.num_rows] * 2
            for lang, text, names, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *others):
                known, found = shared.value.get(lang, {}), words(text)
                if names:
                    known = known | {w.encode(): i for w, i in zip(names, numbers)}
                # A rare word and the end of a text are 0: no phrase goes over them.
                waiting.setdefault(lang, []).append(np.fromiter((known.get(w, 0) for w in [*found, BREAK]), np.int64, len(found) + 1))
                size += len(found)
            if size > WORDS_AT_ONCE:
                digest()
                size = 0
                if sum(len(n) for _, n in held.values()) > HELD_NGRAMS:
                    yield from flush()
        digest()
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, size = None, [], 0

        def result() -> Iterator[pa.RecordBatch]:
            lang, n, _ = key
            numbers, times = nf.merged(parts)
            enough = times >= least
            numbers, times = [x[enough] for x in numbers], times[enough]
            slots = mark(lang, numbers).astype(np.int64) if n == 2 else np.zeros(len(times), np.int64)
            ids = nf.unpack(numbers, shapes[n])
            for i in range(0, len(times), 1 << 15):
                cut = slice(i, i + (1 << 15))
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(times[cut]), pa.string()), pa.array(list(ids[cut]), pa.list_(pa.int64())), pa.array(times[cut]),
                    pa.array(slots[cut])], ["lang", "ids", "n", "mark"])

        for batch in slices(batches, 64):
            for row in batch.to_pylist():
                at = row["lang"], row["size"], row["part"]
                if at != key:
                    if parts:
                        yield from result()
                    key, parts, size = at, [], 0
                parts.append(nf.decode(row, shapes[row["size"]], row["part"], part_bits))
                size += row["entries"]
                if size > 2 * NGRAMS_PER_PART:
                    parts = [nf.merged(parts)]
                    size = len(parts[0][1])
        if parts:
            yield from result()

    many = pa.list_(pa.binary())
    kinds = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.int64()), ("entries", pa.int64()), ("width", pa.int32()),
                       ("runs", pa.binary()), ("remainders", pa.binary()), ("further", many), ("counters", pa.binary()),
                       ("large", pa.list_(pa.int64()))])
    by = ["lang", "size", "part"]
    filters = map_batches(docs, fill, f"lang string, size int, part long, {nf.FILTER}").repartition(*by).sortWithinPartitions(*by)
    return map_batches(filters, merge, "lang string, ids array<long>, n long, mark long")


def find_phrases(docs: DataFrame, least: int = 100, top: int | None = None, lang: str = "lang", text: str = "text",
                 most_shared: int = SHARED_WORDS) -> DataFrame:
    """Phrases of 2 to 5 words found `least` times or more, by language: `phrase`, its count `a`, `l`, `r`, `n`, `score`, `rank`.

    Cut after any of its words, a phrase has a first part found `l` times and a rest found `r` times; with `n` words
    in all, the score is 1000 a n / (l r), rounded down, for the cut where it is lowest.  A phrase that only ever
    comes up inside one longer phrase is left out.  `top` keeps the first so many of each language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.encode(F.col(text), "UTF-8").alias("text"))
    counts = written(count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()), "word-counts")
    vocabulary = written(numbered(counts.where("word is not null")), "word-ids")
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    size = vocabulary.agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("words")).first()
    n_words = totals.agg(F.sum("total")).first()[0] or 0
    bits = max((size["id"] or 1).bit_length(), 2)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_bits = max(tasks, n_words // NGRAMS_PER_PART).bit_length()

    enough = shared_from(vocabulary, most_shared)
    table = vocabulary.where(F.col("n") >= enough).select("lang", "word", "id").toArrow()
    ids: dict[str, dict[bytes, int]] = {}
    for name, word, i in zip(*(c.to_pylist() for c in table.columns)):
        ids.setdefault(name, {})[word.encode()] = i
    shared = spark.sparkContext.broadcast(ids)
    if table.num_rows < size["words"]:
        docs = written(with_other_ids(docs, vocabulary.where(F.col("n") < enough), shared), "phrase-words")

    pairs = written(count_ngrams(docs, [2], bits, part_bits, least, shared), "pairs")
    bitmap = np.zeros(1 << max(min(MARK_BITS, 2 * bits) - 6, 0), np.uint64)
    # One bit for each mark, so what is collected has a fixed size however many pairs there are.
    seen = pairs.groupBy(F.shiftright("mark", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 AS int)))").alias("bits")).toArrow()
    bitmap[seen["at"].to_numpy()] = seen["bits"].to_numpy().view(np.uint64)
    longer = count_ngrams(docs, list(range(3, LONGEST + 1)), bits, part_bits, least, shared, spark.sparkContext.broadcast(bitmap))
    phrases = written(pairs.unionByName(longer).drop("mark"), "phrases")
    return ranked(scored(phrases, vocabulary, totals), vocabulary, top)


def scored(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases that no longer one explains, with the counts and score of their weakest cut."""
    length = F.size("ids")
    inner = phrases.where(length > 2).select("lang", "n", F.explode(F.array(
        F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids")).distinct()
    own = phrases.join(inner, ["lang", "ids", "n"], "left_anti")
    known = phrases.unionByName(vocabulary.select("lang", F.array(F.col("id").cast("long")).alias("ids"), "n"))
    cuts = own.select("lang", "ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("slice(ids, 1, k)")).withColumn("right", F.expr("slice(ids, k + 1, size(ids) - k)"))
    cuts = (cuts.join(known.select("lang", F.col("ids").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("ids").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    score = F.expr("(cast(a AS decimal(18)) * cast(total AS decimal(16)) * 1000) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))")
    return (cuts.withColumn("score", score).groupBy("lang", "ids")
            .agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
            .select("lang", "ids", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def ranked(found: DataFrame, vocabulary: DataFrame, top: int | None) -> DataFrame:
    """Spell the phrases out and number them by score, then count, then text."""
    def by_lang(*more: Column) -> Window:
        return Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), *more)

    if top:
        found = found.withColumn("rank", F.rank().over(by_lang())).where(F.col("rank") <= top).drop("rank")
    spelt = (found.select("lang", "ids", F.posexplode("ids").alias("i", "id"))
             .join(vocabulary.select("lang", "id", "word"), ["lang", "id"]).groupBy("lang", "ids")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    found = found.join(spelt, ["lang", "ids"]).withColumn("rank", F.row_number().over(by_lang(F.col("phrase"))).cast("long"))
    return (found.where(F.col("rank") <= top) if top else found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language among all documents."""
    return find_phrases(read(spark, tables_dir, "documents"), top=2000)
