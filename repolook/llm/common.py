"""Helpers shared by the text operators: inputs, scratch tables and Arrow functions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.session import ship_package, work_path

ROWS_AT_ONCE = 512


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared working folder and read back.

    Later steps then read a finished table, so a lost executor costs a few tasks
    and nothing before the table is computed again.
    """
    path = work_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """`mapInArrow` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(make, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that only a few texts exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[str]:
    """The texts of a column, null as empty."""
    return ["" if t is None else t for t in column.to_pylist()]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key, folds: int):
    """A stable split of rows: crc32 of the key as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def shared_from(counted: DataFrame, most: int) -> int:
    """The smallest power of two that the `n` of at most `most` rows of `counted` reach."""
    sizes = dict(counted.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect())
    level, held = 62, 0
    while level and held + sizes.get(level - 1, 0) <= most:
        level -= 1
        held += sizes.get(level, 0)
    return 1 << level
