"""Token ids in a compact binary format with direct access to every token.

Ids are cut into bytes.  Level 0 holds the lowest byte of every id, level 1 the
next byte of those ids that have one, and so on.  A bitmap per level marks the ids
that continue, and a rank directory counts the marks before every block of bits, so
token `i` is found with one lookup per level and no other token is decoded.

A written folder is a Parquet dataset of segments in ascending key order, each with
the codes of some million tokens and the keys and lengths of its documents.

Defined cases: null text is empty, so its document holds the end id alone; documents
with equal keys lie next to each other; null keys come first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolook.llm.byte_bpe import WordCachedEncoder
from repolook.llm.common import map_batches, read, slices, tokenizer_path
from repolook.session import work_path

BLOCK = 512
SEGMENT_TOKENS = 1 << 20
SEGMENTS = ("part int, first_token long, n_tokens long, keys array<long>, lengths array<long>,"
            " levels array<binary>, bitmaps array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of unsigned ids."""
    levels, bitmaps, ranks, rest = [], [], [], ids.astype(np.uint32)
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            return levels, bitmaps, ranks
        bitmaps.append(np.packbits(more, bitorder="little").tobytes())
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64))[:-1]])
        ranks.append(before.astype("<u4").tobytes())
        rest = rest[more]


def unpack(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype=np.uint32)
    for depth in range(len(levels) - 1, -1, -1):
        low = np.frombuffer(levels[depth], np.uint8).astype(np.uint32)
        if depth < len(bitmaps):
            more = np.unpackbits(np.frombuffer(bitmaps[depth], np.uint8), count=len(low), bitorder="little").astype(bool)
            low[more] |= ids << 8
        ids = low
    return ids


def token_at(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], i: int) -> int:
    """One id, without decoding any other."""
    value = levels[0][i]
    for depth, bits in enumerate(bitmaps):
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        block = i // BLOCK
        start = int.from_bytes(ranks[depth][4 * block:4 * block + 4], "little")
        between = int.from_bytes(bits[block * BLOCK // 8:(i >> 3) + 1], "little") & ((1 << (i - block * BLOCK)) - 1)
        i = start + between.bit_count()
        value |= levels[depth + 1][i] << 8 * (depth + 1)
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close it with `end_id`, and write the segments in ascending `key` order."""
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = WordCachedEncoder(definition), TaskContext.get().partitionId(), 0
        keys, codes, held = [], [], 0

        def segment() -> pa.RecordBatch:
            levels, bitmaps, ranks = pack(np.frombuffer(b"".join(codes), "<u4"))
            row = {"part": part, "first_token": first, "n_tokens": held, "keys": keys,
                   "lengths": [len(c) // 4 for c in codes], "levels": levels, "bitmaps": bitmaps, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row], schema=kinds)

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                keys.append(k)
                codes.append(ids + end)
                held += len(codes[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    first, keys, codes, held = first + held, [], [], 0
        if keys:
            yield segment()

    many = pa.list_(pa.binary())
    kinds = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                       ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                       ("levels", many), ("bitmaps", many), ("ranks", many)])
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    map_batches(ordered, encode, SEGMENTS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: `key`, `start` (tokens of all documents before it), `n_tokens` and `ids` (little-endian, 4 bytes each)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = unpack(row["levels"], row["bitmaps"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for i in range(0, len(ends), 256):
                cut = slice(i, i + 256)
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(row["keys"][cut], pa.int64()),
                    "start": pa.array(starts[cut] + row["before"] + row["first_token"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"][cut], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[cut], ends[cut])], pa.binary())})

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each task that wrote, so the running sum and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return map_batches(segments.join(F.broadcast(parts), "part").drop("ranks"), decode,
                       "key long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents, read the files back, and give each document's place and checksum."""
    path = work_path(spark, "tokens", uuid.uuid4().hex)
    write_tokens(read(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                           F.crc32("ids").alias("ids_crc32"))
