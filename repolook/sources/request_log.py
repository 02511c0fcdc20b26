"""The request log: an append-only table of (log_id, msg_id, cliente, texto, logged_at).

New requests are appended once per msg_id: a request whose msg_id is already
in the log is skipped, so replays and re-runs add nothing.  Rows with a null
msg_id (from older writers) never match.  Existing rows are never rewritten.

The table is Parquet in folders that each hold a range of message ids.  Message ids are given
on arrival, so a stream's batch touches one or two ranges and reads only those, however
long the log has grown.  A JDBC URL sends the rows to a database instead, with the same merge rule.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.session import path_exists
from repolook.sources.tables import REQUEST_LOG

LOG_COLUMNS = ["log_id", "msg_id", "cliente", "texto", "logged_at"]
IDS_PER_FOLDER = 1 << 24


def folder_key(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def id_range(msg_id: Column) -> Column:
    """The number of the folder that holds a message id; null for rows without one."""
    return F.floor(msg_id / F.lit(IDS_PER_FOLDER)).cast("long")


def read_log(spark: SparkSession, path: str, jdbc: dict | None = None) -> DataFrame:
    if jdbc:
        return spark.read.jdbc(jdbc["url"], jdbc["table"], properties=jdbc.get("properties", {}))
    return spark.read.schema(REQUEST_LOG).parquet(path).select(*LOG_COLUMNS)


def seed_log(spark: SparkSession, existing: DataFrame, path: str) -> None:
    """Create the log at `path` from existing rows, unless it is already there.

    A folder that a stopped run left unfinished raises an error.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    _write(existing.select(*LOG_COLUMNS), path, "errorifexists")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    (rows.withColumn("id_range", id_range(F.col("msg_id"))).repartition("id_range", F.pmod(F.xxhash64("log_id"), F.lit(8)))
     .write.mode(mode).partitionBy("id_range").parquet(path))


def logged_in(log: DataFrame, ranges: list[int]) -> DataFrame:
    """The logged message ids of the given ranges; other folders are not read."""
    in_range = F.col("id_range").isin(ranges) if "id_range" in log.columns else id_range(F.col("msg_id")).isin(ranges)
    return log.where(in_range & F.col("msg_id").isNotNull()).select("msg_id")


def new_log_rows(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted requests whose msg_id no log row carries, as log rows.

    A new row's log_id is -1 minus its msg_id: unique, below all ids of older writers, which start
    at 0, and the same if the row is made again.
    """
    ranges = [r.r for r in requests.select(id_range(F.col("msg_id")).alias("r")).distinct().collect()]
    fresh = requests.dropDuplicates(["msg_id"]).join(logged_in(log, ranges), "msg_id", "left_anti")
    return fresh.select((F.lit(-1) - F.col("msg_id")).alias("log_id"), "msg_id", F.col("client_id").alias("cliente"),
                        F.col("text").alias("texto"), F.current_timestamp().alias("logged_at"))


def append_new_requests(spark: SparkSession, requests: DataFrame, path: str,
                        jdbc: dict | None = None) -> int:
    """Append every not-yet-logged accepted request; returns the number of rows written.

    A failed write raises: nothing is swallowed.
    """
    log = read_log(spark, path, jdbc) if jdbc else spark.read.schema(REQUEST_LOG).parquet(path)
    rows = new_log_rows(requests, log).cache()
    try:
        n = rows.count()
        if n:
            if jdbc:
                rows.write.jdbc(jdbc["url"], jdbc["table"], mode="append", properties=jdbc.get("properties", {}))
            else:
                _write(rows, path, "append")
        return n
    finally:
        rows.unpersist()
