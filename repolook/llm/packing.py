"""Packing of tokenized documents into training sequences by online best-fit.

Every task keeps a fixed number of open sequences in a bitset keyed by free space,
so the tightest one that fits is found with two bit operations.  When too many are
open, the fullest is closed.  Only documents longer than a sequence are cut; their
first piece is the shorter one.

Defined cases: null text is empty, so its document is the end id alone; equal keys are
packed like any others; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.byte_bpe import WordCachedEncoder
from repolook.llm.common import map_batches, read, slices, tokenizer_path

OPEN_SEQUENCES = 2048
DOCS_AT_ONCE = 2048


class OpenBins:
    """Open sequences by free space; `place` gives the sequence and offset for a piece."""

    def __init__(self, capacity: int, most: int = OPEN_SEQUENCES):
        self.capacity, self.most, self.open, self.made = capacity, most, 0, 0
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - space


def pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole if it fits, else the short piece first."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece: key, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`."""
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = WordCachedEncoder(definition), OpenBins(capacity)
        task = TaskContext.get().partitionId() << 36
        for batch in slices(batches, DOCS_AT_ONCE):
            found = []
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids += end
                found += [(n, k, i, a, ids[4 * a:4 * (a + n)]) for i, (a, n) in enumerate(pieces(len(ids) // 4, capacity))]
            found.sort(key=lambda x: -x[0])
            at = [bins.place(x[0]) for x in found]
            for i in range(0, len(found), DOCS_AT_ONCE):
                part, place = found[i:i + DOCS_AT_ONCE], at[i:i + DOCS_AT_ONCE]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([x[1] for x in part], pa.int64()), "piece": pa.array([x[2] for x in part], pa.int32()),
                    "start": pa.array([x[3] for x in part], pa.int64()), "length": pa.array([x[0] for x in part], pa.int64()),
                    "ids": pa.array([x[4] for x in part], pa.binary()),
                    "sequence_id": pa.array([task + s for s, _ in place], pa.int64()),
                    "offset": pa.array([o for _, o in place], pa.int64())})

    return map_batches(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), fill,
                       "key long, piece int, start long, length long, ids binary, sequence_id long, offset long"
                       ).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of every piece."""
    return packed_rows(read(spark, tables_dir, "documents"))


def packed_rows(docs: DataFrame) -> DataFrame:
    found = pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
