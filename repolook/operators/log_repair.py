"""Repair of a request log that a stopped run left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.timecols import MICROS_PER_SECOND


def latest_request(entries: DataFrame, requests: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """For each entry, `found`: the latest request of the same client and text at or before it, however long ago.

    entries and requests: `client`, `text`, `t` (timestamp) and `id`.  Runs are taken per time chunk, and each chunk
    starts with the latest request of the chunks before it, so a popular text of a busy client is no single task.
    """
    keys = ["client", "text"]
    both = (entries.select(*keys, "t", "id", F.lit(1).alias("probe")).unionByName(requests.select(*keys, "t", "id", F.lit(0).alias("probe")))
            .withColumn("us", F.unix_micros("t")).withColumn("chunk", F.floor(F.col("us") / F.lit(chunk_s * MICROS_PER_SECOND)))
            .withColumn("request", F.when(F.col("probe") == 0, F.struct("us", "id"))))
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "chunk").agg(F.max("request").alias("last")).select(*keys, "chunk", F.max("last").over(earlier).alias("carried"))
    inside = Window.partitionBy(*keys, "chunk").orderBy("us", "probe", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("own", F.last("request", ignorenulls=True).over(inside)).where("probe = 1")
            .join(carried, [*keys, "chunk"]).select("id", F.coalesce("own", "carried")["id"].alias("found")))


def repair_log(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Every log entry with its request's id and full text, and a `status`.

    An entry without msg_id belongs to the latest request of its client before it whose text up to the first
    '--' is the entry's.  'untraced' entries have no accepted request and stay as they are; all but a request's first entry
    are a 'repeat'; the others are 'kept'.
    """
    cut = requests.select(F.col("client_id").alias("client"), F.substring_index("text", "--", 1).alias("text"), F.col("recv_at").alias("t"),
                          F.col("msg_id").alias("id"))
    old = log.where("msg_id IS NULL").select(F.col("cliente").alias("client"), F.col("texto").alias("text"), F.col("logged_at").alias("t"),
                                             F.col("log_id").alias("id"))
    traced = log.join(latest_request(old, cut).withColumnRenamed("id", "log_id"), "log_id", "left")
    traced = (traced.withColumn("msg_id", F.coalesce("msg_id", "found"))
              .join(requests.select("msg_id", "text"), "msg_id", "left"))
    first = (traced.where("text IS NOT NULL").groupBy("msg_id").agg(F.min(F.struct("logged_at", "log_id")).alias("first"))
             .select("msg_id", F.col("first.log_id").alias("first_id")))
    status = (F.when(F.col("text").isNull(), "untraced").when(F.col("first_id") == F.col("log_id"), "kept").otherwise("repeat"))
    return traced.join(first, "msg_id", "left").select("log_id", "msg_id", "cliente", F.coalesce("text", "texto").alias("texto"), "logged_at",
                                                       status.alias("status"))
