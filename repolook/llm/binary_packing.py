"""Packing without mixing documents: every document is cut into pieces of binary length.

A document of `n` tokens gives as many whole sequences of `longest` tokens as it fills and,
from what is left, one piece for each set bit of its length.  Each piece is a sequence of
its own, so none needs padding and no attention crosses from one document to another.
Pieces of one length form a bucket; a training batch takes from a single bucket, with
more sequences the shorter they are, so that every batch holds the same number of tokens.

Defined cases: null text is empty, so its document is the end id alone; repeated or null keys
are cut like any others; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.byte_bpe import WordCachedEncoder
from repolook.llm.common import map_batches, read, slices, tokenizer_path

ROWS_OUT = 2048


def binary_pieces(length: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first; `longest` is a power of two."""
    whole, rest = divmod(length, longest)
    found = [(i * longest, longest) for i in range(whole)]
    start = whole * longest
    while rest:
        piece = 1 << (rest.bit_length() - 1)
        found.append((start, piece))
        start, rest = start + piece, rest - piece
    return found


def cut(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 2048,
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per sequence: key, `start` and `length` in its document, `doc_tokens`, `ids` and `sequence_id`."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")
    kinds = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                       ("ids", pa.binary()), ("sequence_id", pa.int64())])

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, rows = WordCachedEncoder(definition), TaskContext.get().partitionId() << 36, []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids += end
                for start, length in binary_pieces(len(ids) // 4, longest):
                    rows.append((k, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)], number))
                    number += 1
                    if len(rows) == ROWS_OUT:
                        yield flush()
                        rows = []
        if rows:
            yield flush()

    return map_batches(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), decompose,
                       "key long, start long, length long, doc_tokens long, ids binary, sequence_id long"
                       ).withColumnRenamed("key", key)


def write_buckets(sequences: DataFrame, path: str, batch_tokens: int = 1 << 20) -> None:
    """Write each length to a folder of its own, in rows that hold one training batch each.

    A row of `length=L` has `ids`, up to `batch_tokens / L` sequences after one another, and
    `keys`, their documents.  Every task batches the sequences it made, without moving them, so
    only the last batch of a task and length can be smaller.
    """
    columns = sequences.columns
    key = columns[0]
    kinds = pa.schema([("length", pa.int64()), ("keys", pa.list_(pa.int64())), ("ids", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_batches: dict[int, tuple[list[int], list[bytes]]] = {}
        for batch in slices(batches):
            for k, length, ids in zip(*(c.to_pylist() for c in batch.columns)):
                keys, codes = open_batches.setdefault(length, ([], []))
                keys.append(k)
                codes.append(ids)
                if len(keys) * length >= batch_tokens:
                    yield pa.RecordBatch.from_pylist([{"length": length, "keys": keys, "ids": b"".join(codes)}], schema=kinds)
                    del open_batches[length]
        for length, (keys, codes) in sorted(open_batches.items()):
            yield pa.RecordBatch.from_pylist([{"length": length, "keys": keys, "ids": b"".join(codes)}], schema=kinds)

    batched = map_batches(sequences.select(F.col(key).alias("key"), "length", "ids"), gather,
                          "length long, keys array<long>, ids binary")
    batched.write.partitionBy("length").parquet(path)


def binary_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of 1 to 2048 tokens, with a checksum of each."""
    found = cut(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                        F.lit(0).cast("long").alias("offset"))
