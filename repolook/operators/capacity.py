"""How many connections each broker held open over time.

A connection adds one at its opening and takes one away at its closing.  Running sums
are taken inside time chunks, and each chunk starts with what the earlier ones left
open, so one broker's connections are spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.timecols import MICROS_PER_SECOND

BROKER_CONNECTIONS = 9


def broker_capacity(slots: DataFrame, limit: int = BROKER_CONNECTIONS, chunk_s: int = 86_400) -> DataFrame:
    """Per broker: connections, the most open at once and since when, and the seconds with more than `limit` open.

    A connection without a closing time stays open to the latest time in `slots`.  One that closed at or
    before its opening was never open.  Copies of a connection count once.
    """
    rows = slots.select("broker_id", "conn_id", F.unix_micros("opened_at").alias("a"), F.unix_micros("closed_at").alias("b")).distinct()
    end = slots.agg(F.greatest(F.unix_micros(F.max("opened_at")), F.unix_micros(F.max("closed_at")))).first()[0]
    changes = (rows.where("b IS NULL OR b > a")
               .select("broker_id", F.explode(F.array(F.struct(F.col("a").alias("t"), F.lit(1).alias("by")),
                                                      F.struct(F.col("b").alias("t"), F.lit(-1).alias("by")))).alias("c"))
               .where("c.t IS NOT NULL").groupBy("broker_id", F.col("c.t").alias("t")).agg(F.sum("c.by").alias("by"))
               .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_s * MICROS_PER_SECOND))))
    # One row for each broker and chunk: what was open before it, and when the next one begins.
    chunks = Window.partitionBy("broker_id").orderBy("chunk")
    carried = (changes.groupBy("broker_id", "chunk").agg(F.sum("by").alias("by"), F.min("t").alias("first"))
               .select("broker_id", "chunk", (F.sum("by").over(chunks) - F.col("by")).alias("before"),
                       F.lead("first").over(chunks).alias("next_chunk")))
    inside = Window.partitionBy("broker_id", "chunk").orderBy("t")
    levels = (changes.join(carried, ["broker_id", "chunk"])
              .withColumn("open", F.col("before") + F.sum("by").over(inside))
              .withColumn("until", F.coalesce(F.lead("t").over(inside), F.col("next_chunk"), F.lit(end))))
    busy = levels.groupBy("broker_id").agg(
        F.max(F.struct("open", (-F.col("t")).alias("t"))).alias("peak"),
        F.sum(F.when(F.col("open") > limit, F.col("until") - F.col("t")).otherwise(0)).alias("over"))
    return (rows.groupBy("broker_id").agg(F.count_distinct("conn_id").alias("n_connections"))
            .join(busy, "broker_id", "left")
            .select("broker_id", "n_connections", F.coalesce("peak.open", F.lit(0)).cast("long").alias("peak_open"),
                    F.timestamp_micros(-F.col("peak.t")).alias("peak_at"),
                    (F.coalesce("over", F.lit(0)) / F.lit(float(MICROS_PER_SECOND))).alias("seconds_over")))
