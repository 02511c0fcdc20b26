"""Near-duplicate documents: a Jaccard join on word shingles by PartEnum signatures.

Two documents are linked when the sets of their five-word shingles have a Jaccard
similarity of at least 0.8.  Sets of similar size share a band.  Within a band the
shingle domain is split by hash into groups of three parts, sized so that a part holds
about two shingles, and each pair of parts of a group gives one signature: the hash of
the shingles in it.  One part of three may therefore differ.  Every set emits `GROUPS`
groups per band (small domains are split anew with other seeds, large ones give their
first groups), in its own band and the next, so a similar pair meets in one band at least.
A pair exactly at the limit agrees on a given group with probability above 0.7; that it
shares no signature at all has a chance below one in a thousand million.

Signatures only propose pairs.  A 2048-bit sketch drops pairs that are far apart (it
mistakes a linked pair with a chance below 1e-9), and the shingle sets themselves decide.

No group is expanded into all its pairs: sets that share a signature are first compared
with the most central of them, and then only across components that are still apart.
There, shingles that no other such set has bound what two sets can have in common, and a pair
that shares several signatures comes up at the least of them only.

Defined cases: documents with equal shingle sets are one node; fewer than five words
form one shingle; null texts and texts without words are linked with nothing; documents
with equal keys are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolook.llm.common import map_batches, read, slices, texts, written
from repolook.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
GROUPS = 17
SHINGLES_PER_PART = 2.0
PAIRS_OF_PARTS = ((0, 1), (0, 2), (1, 2))
#: One-bit min-hashes disagree on 10 % of the bits at the limit; more than 291 of 2048 have a chance below 1e-9.
SKETCH_BITS = 2048
MOST_DIFFERENT_BITS = 291

_RNG = np.random.default_rng(20240613)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = _RNG.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


class Shingler:
    """Hashes of the distinct shingles of a text, sorted; words are hashed by running sums over its bytes."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), np.uint8)
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(_STEP, 2 * len(raw) + 64), _powers(_STEP_BACK, 2 * len(raw) + 64)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
        edge = np.flatnonzero(np.diff(inside))
        start, end = edge[::2], edge[1::2]
        if not len(start):
            return np.zeros(0, np.uint64)
        lower = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[lower] * self.up[:len(raw)], dtype=np.uint64)])
        words = mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))
        n = min(SHINGLE_WORDS, len(words))
        shingles = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            shingles += words[i:len(words) - n + 1 + i] * _PLACE[i]
        return np.unique(mix(shingles))


def sketch(shingles: np.ndarray) -> list[int]:
    """One bit of each of the min-hashes, as signed longs."""
    least, short = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 64):  # small enough for a core's cache
        np.minimum(least, (short[i:i + 64, None] * _SKETCH).min(axis=0), out=least)
    bits = np.packbits((mix(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8))
    return bits.view("<i8").tolist()


def far_bits(a: str, b: str) -> Column:
    """In how many bits two sketch columns differ."""
    return sum((F.bit_count(F.expr(f"get({a}, {i}) ^ get({b}, {i})")) for i in range(SKETCH_BITS // 64)), F.lit(0))


def band(size: int) -> int:
    """Sizes of one band differ by less than the least ratio that linked sets can have."""
    return math.floor(math.log(size) / -math.log(PERCENT / 100) + 1e-9)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set in its own band and the next."""
    found = []
    for b in (band(len(shingles)), band(len(shingles)) + 1):
        groups = max(1, math.ceil((100 / PERCENT) ** b / (3 * SHINGLES_PER_PART)))
        for seed in range(math.ceil(GROUPS / groups)):
            hashes = shingles if seed == 0 else mix(shingles + np.uint64(seed * int(_STEP) % (1 << 64)))
            part = (hashes >> np.uint64(32)) * np.uint64(3 * groups) >> np.uint64(32)
            used = min(groups, GROUPS - seed * groups)
            inside = part < 3 * used
            part, inner = part[inside].astype(np.int64), mix(hashes[inside])
            order = np.argsort(part, kind="stable")
            sums = np.zeros(3 * used, np.uint64)
            if len(order):
                first = np.flatnonzero(np.diff(part[order], prepend=-1))
                sums[part[order][first]] = np.add.reduceat(inner[order], first)
            sums = sums.reshape(used, 3)
            place = (np.arange(used, dtype=np.uint64) + np.uint64(seed * groups + GROUPS * b)) * np.uint64(3)
            for i, (x, y) in enumerate(PAIRS_OF_PARTS):
                both = (sums[:, x] != 0) | (sums[:, y] != 0)
                found.append(mix(mix(sums[:, x] + _STEP) + sums[:, y] * _PLACE[0] + mix(place + np.uint64(i)))[both])
    return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in slices(batches):
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            s = shingler(text)
            if len(s):
                rows.append((key, len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)), sketch(s),
                             signatures(s).view(np.int64)))
            else:
                rows.append((key, 0, 0, [], []))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         names=["key", "n_shingles", "content", "sketch", "signatures"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([shingler(t).view(np.int64) for t in texts(batch.column(1))], pa.list_(pa.int64()))],
            names=["key", "shingles"])


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs `(a, b)` whose shingle sets, given as `(key, shingles)`, are similar enough."""
    both = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b")).cast("long")))
    return both.where(100 * F.col("common") >= PERCENT * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def shared_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node, how many of its shingles another of the nodes has too: `(key, n_shared)`."""
    own = (sets.join(nodes, "key", "left_semi").select("key", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key")).where("n = 1").groupBy("key").agg(F.count(F.lit(1)).alias("own")))
    return nodes.join(own, "key", "left").select("key", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("n_shared"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, `n_shingles` and `component_id`, the smallest key reachable by links."""
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = written(map_batches(docs, _describe, "key long, n_shingles long, content long, sketch array<long>,"
                                    " signatures array<long>"), "signatures")
    # Equal sets become one node, named by the smallest key.
    nodes = written(described.where("n_shingles > 0").groupBy("content", "n_shingles").agg(
        F.min_by(F.struct("key", "sketch"), "key").alias("node")).select("content", "n_shingles", "node.*"), "nodes")
    emitted = (described.select("key", "signatures").join(nodes, "key", "left_semi")
               .select("key", F.explode("signatures").alias("signature")))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("signature"))
    members = written(emitted.withColumn("sharing", sharing).where("sharing > 1"), "members")
    # The original of a family of copies shares more with each copy than the copies do with each other.
    central = members.groupBy("key").agg(F.sum("sharing").alias("weight"))
    firsts = members.select("signature", "key").join(central, "key").groupBy("signature").agg(
        F.max(F.struct("weight", "key")).alias("top")).select("signature", F.col("top.key").alias("first"))

    shingles = written(map_batches(docs.join(members, "key", "left_semi"), _shingles, "key long, shingles array<long>"), "shingles")
    sets = nodes.select("key", "n_shingles", "sketch")
    other = sets.withColumnsRenamed({"key": "key_b", "n_shingles": "n_b", "sketch": "sketch_b"})
    near = ((far_bits("sketch", "sketch_b") <= MOST_DIFFERENT_BITS)
            & (100 * F.col("n_shingles") >= PERCENT * F.col("n_b")) & (100 * F.col("n_b") >= PERCENT * F.col("n_shingles")))
    stars = written(members.join(firsts, "signature").where("key != first")
                    .select(F.least("first", "key").alias("key"), F.greatest("first", "key").alias("key_b")).distinct()
                    .join(sets, "key").join(other, "key_b").where(near)
                    .select(F.col("key").alias("a"), F.col("key_b").alias("b")), "pairs")
    links = written(linked(stars, shingles), "links")
    components = written(connected_components(links), "components")

    # Members of one signature that are still apart: the pairs across components, but for those already compared.
    placed = (members.join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    apart = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    placed = written(placed.join(apart.select("signature"), "signature", "left_semi"), "apart")
    # What two of them have in common, each shares with another: an exact bound, which clears the outliers of a large family.
    shared = shared_shingles(sets.join(placed, "key", "left_semi").select("key", "n_shingles"), shingles)
    own = placed.groupBy("key").agg(F.collect_list("signature").alias("signatures"))
    about = sets.join(shared, "key").where(100 * F.col("n_shared") >= PERCENT * F.col("n_shingles")).join(own, "key")
    placed = written(placed.select("key", "signature", "component").join(about, "key")
                     .withColumn("earlier", F.expr("filter(signatures, s -> s < signature)")).drop("signatures"), "apart")
    # Both sides have the same columns, so that they are shuffled once.
    across = placed.alias("x").join(placed.alias("y"), F.expr(f"""
        x.signature = y.signature and x.component < y.component
        and 100 * x.n_shingles >= {PERCENT} * y.n_shingles and 100 * y.n_shingles >= {PERCENT} * x.n_shingles
        and 100 * least(x.n_shared, y.n_shared)
            >= {PERCENT} * (x.n_shingles + y.n_shingles - least(x.n_shared, y.n_shared))""")
        & (far_bits("x.sketch", "y.sketch") <= MOST_DIFFERENT_BITS) & ~F.arrays_overlap("x.earlier", "y.earlier"))
    across = across.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    more = written(linked(written(across.join(stars, ["a", "b"], "left_anti"), "pairs"), shingles), "links")
    if more.head(1):
        components = connected_components(links.unionByName(more))

    named = (nodes.select("content", "n_shingles", F.col("key").alias("node"))
             .join(components, "node", "left").select("content", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    return (described.select("key", "n_shingles", "content").join(named, ["content", "n_shingles"], "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
