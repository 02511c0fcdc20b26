"""Declared schemas of the service's tables, and batch and stream scans of them.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables folder.
Scans always declare the schema, so a drifting file fails fast instead of
being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPO_LISTING = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("updated", T.StringType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType()),
])

BROKER_SLOTS = T.StructType([
    T.StructField("conn_id", T.LongType(), False),
    T.StructField("broker_id", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("peer_host", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])

BROKER_LINES = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("broker_id", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("recv_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("msg_id", T.LongType()),
    T.StructField("cliente", T.StringType()),
    T.StructField("texto", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

REPLY_LOG = T.StructType([
    T.StructField("reply_id", T.LongType(), False),
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

SAMPLE_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("producer_id", T.LongType()),
    T.StructField("recv_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LINEAR_MODELS = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "repo_listing": REPO_LISTING,
    "catalog_lines": CATALOG_LINES,
    "broker_slots": BROKER_SLOTS,
    "broker_lines": BROKER_LINES,
    "request_log": REQUEST_LOG,
    "reply_log": REPLY_LOG,
    "sample_lines": SAMPLE_LINES,
    "linear_models": LINEAR_MODELS,
}


FILES_PER_BATCH = "64"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def files_per_batch(spark: SparkSession, most: int | None = None) -> str:
    """The most files a stream takes into one batch: `most`, or the session setting
    `spark.repolook.stream.maxFilesPerBatch`, or else `FILES_PER_BATCH`."""
    return str(most or spark.conf.get("spark.repolook.stream.maxFilesPerBatch", FILES_PER_BATCH))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of all text files in `folder` and below, as they arrive: `value` and the `file` of each."""
    return (spark.readStream.option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch(spark, max_files_per_trigger)).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file")))


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None, path: str | None = None) -> DataFrame:
    """Stream scan of one table: every new file of the dataset becomes input.

    The table may be a single file or a folder of part files; a single file
    is picked out of its folder by name, since file streams watch folders.
    `path` names a dataset of the same form that lies elsewhere.
    """
    path = path or table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    reader = reader.option("maxFilesPerTrigger", files_per_batch(spark, max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).load(folder)
    return reader.load(path)
