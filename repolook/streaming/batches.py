"""Exactly-once building blocks for foreachBatch handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolook.session import path_exists

BATCH_COL = "batch_id"


class BatchTable:
    """A Parquet table written in partitions keyed by micro-batch id.

    `write(df, batch_id)` replaces that batch's partitions and nothing else, so
    a replayed batch leaves the table as if it had run once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = (), spread_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.extra = tuple(partition_by)
        self.spread_by = tuple(spread_by)
        self.partition_by = self.extra + (BATCH_COL,)
        self._full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*self.schema.fieldNames())
        if self.extra:
            # Range-partition on the folder columns (then `spread_by`), so each folder
            # gets about one file per batch while a large folder still spans several tasks.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *self.extra, *self.spread_by)
        (out.withColumn(BATCH_COL, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.path))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self._full)
        try:
            return self.spark.read.schema(self._full).parquet(self.path)
        except Exception as exc:  # a folder holding only commit markers
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer" in str(exc):
                return self.spark.createDataFrame([], self._full)
            raise

    def read_before(self, batch_id: int) -> DataFrame:
        return self.read().filter(F.col(BATCH_COL) < F.lit(int(batch_id)))


class Ledger:
    """Report lines that were published, each key once, in the micro-batch in which it was done.

    A micro-batch that is repeated after a stop sees the same earlier entries and so publishes
    the same lines again in their old place: a stop between computing and publishing
    neither repeats nor loses one.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "batch_start"):
        self.key = key
        self.table = BatchTable(spark, path, T.StructType([T.StructField(key, T.TimestampType()), T.StructField("line", T.StringType())]))

    def publish(self, lines: DataFrame, batch_id: int, since=None) -> None:
        """Publish the `lines` whose key no earlier micro-batch published; all have keys from `since` on."""
        earlier = self.table.read().where(F.col(BATCH_COL) != F.lit(int(batch_id)))
        if batch_id >= 0:
            earlier = earlier.where(F.col(BATCH_COL) < F.lit(int(batch_id)))
        if since is not None:
            earlier = earlier.where(F.col(self.key) >= F.lit(since))
        self.table.write(lines.join(earlier.select(self.key), self.key, "left_anti"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(self.key, "line")


def fresh_rows(batch: DataFrame, batch_id: int, seen: BatchTable, key: str, time_col: str) -> DataFrame:
    """Rows of this micro-batch whose key no earlier micro-batch delivered.

    A replay repeats its original's every column, its arrival time included, so
    only earlier keys of the same arrival hour can match; `seen` is partitioned
    by that hour and only the hours in this batch are read.  `seen` must hold
    `key` and `seen_hour`; the caller records the returned rows in it.
    """
    hour = F.floor(F.unix_micros(F.col(time_col)) / F.lit(3600 * 1_000_000)).cast("long")
    rows = batch.dropDuplicates([key]).withColumn("seen_hour", hour)
    hours = [r[0] for r in rows.select("seen_hour").distinct().collect()]
    if not hours:
        return rows
    prior = seen.read_before(batch_id).filter(F.col("seen_hour").isin(hours)).select(key, "seen_hour")
    return rows.join(prior, [key, "seen_hour"], "left_anti")


def seen_table(spark: SparkSession, path: str, key: str) -> BatchTable:
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("seen_hour", T.LongType())])
    return BatchTable(spark, path, schema, ("seen_hour",), (key,))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Send the stream through `handler`; a rerun resumes from the checkpoint.

    By default everything available is drained and the stream stops.  With the session
    setting `spark.repolook.stream.interval` (such as "2 seconds") it runs on, with one
    batch per interval, until it is stopped.
    """
    interval = stream.sparkSession.conf.get("spark.repolook.stream.interval", None)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {name or ''} failed: {err}")
