"""Per-key timeline operators: as-of lookups and sessions.

All of them run a window over one key's events ordered by time.  A key may
carry a large share of all rows, so windows are partitioned by the key *and*
a time chunk; events near a chunk edge are copied into the neighbouring chunk
so that lookups across the edge stay exact.  Only running frames are used
(unbounded preceding to the current row), which Spark evaluates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.timecols import MICROS_PER_SECOND

DEFAULT_CHUNK_SECONDS = 3600


def _chunk(us, chunk_us):
    return F.floor(us / F.lit(chunk_us))


def latest_before(df: DataFrame, keys: list[str], is_probe: str, lookback_s: float,
                  chunk_s: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """For each probe row, the latest event row of the same key at most `lookback_s` before it.

    df holds probes and events together: keys, `id` (long), `t` (timestamp) and the
    boolean column `is_probe`.  An event at the probe's own time counts; among
    equal times the largest id wins.  Returns the probe rows with event_id and
    event_t, null when there is none.  One shuffle, one running window.
    """
    lookback_us = int(lookback_s * MICROS_PER_SECOND)
    chunk_us = chunk_s * MICROS_PER_SECOND
    if lookback_us > chunk_us:
        raise ValueError("lookback must not exceed the chunk length")
    us = F.unix_micros("t")
    own = _chunk(us, chunk_us)
    # An event also serves probes of the next chunk when it lies within the lookback of its end.
    reach = (F.when(~F.col(is_probe) & (us + F.lit(lookback_us) >= (own + 1) * F.lit(chunk_us)),
                    F.array(own, own + 1)).otherwise(F.array(own)))
    ev = F.when(~F.col(is_probe), F.struct(us.alias("us"), F.col("id").alias("id")))
    w = (Window.partitionBy(*keys, "_chunk").orderBy("_us", F.col(is_probe).cast("int"), "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (df.withColumn("_chunk", F.explode(reach)).withColumn("_us", us).withColumn("_ev", ev)
             .withColumn("_last", F.last("_ev", ignorenulls=True).over(w))
             .filter(F.col(is_probe)))
    hit = F.col("_last.us") >= F.col("_us") - F.lit(lookback_us)
    return (found.withColumn("event_id", F.when(hit, F.col("_last.id")))
            .withColumn("event_t", F.when(hit, F.timestamp_micros(F.col("_last.us"))))
            .drop("_chunk", "_us", "_ev", "_last"))


def next_after(df: DataFrame, keys: list[str], is_probe: str, horizon_s: float,
               chunk_s: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """For each probe row, the earliest event row of the same key strictly after it and at
    most `horizon_s` later.  df: keys, `t`, boolean `is_probe`.  Returns the probe rows
    with event_t (null when none).  One shuffle, one running window."""
    horizon_us = int(horizon_s * MICROS_PER_SECOND)
    chunk_us = chunk_s * MICROS_PER_SECOND
    if horizon_us > chunk_us:
        raise ValueError("horizon must not exceed the chunk length")
    us = F.unix_micros("t")
    own = _chunk(us, chunk_us)
    # An event also serves probes of the previous chunk when it lies within the horizon of its start.
    reach = (F.when(~F.col(is_probe) & (us - F.lit(horizon_us) < own * F.lit(chunk_us)),
                    F.array(own, own - 1)).otherwise(F.array(own)))
    # Descending time, so the running frame sees later rows first; at equal times
    # events come after probes and are therefore not "after" them.
    w = (Window.partitionBy(*keys, "_chunk").orderBy(F.desc("_us"), (~F.col(is_probe)).cast("int"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (df.withColumn("_chunk", F.explode(reach)).withColumn("_us", us)
             .withColumn("_ev", F.when(~F.col(is_probe), us))
             .withColumn("_next", F.last("_ev", ignorenulls=True).over(w))
             .filter(F.col(is_probe)))
    hit = F.col("_next") <= F.col("_us") + F.lit(horizon_us)
    return (found.withColumn("event_t", F.when(hit, F.timestamp_micros("_next")))
            .drop("_chunk", "_us", "_ev", "_next"))


def local_sessions(events: DataFrame, keys: list[str], gap_s: float,
                   chunk_s: int = 86_400) -> DataFrame:
    """Sessions of each key inside each time chunk: runs of events whose gaps are at most `gap_s`.

    events: keys and t.  Returns keys, session_start, session_end, n.  Merge the
    pieces with `merge_sessions` to obtain sessions across chunks.
    """
    chunk_us = chunk_s * MICROS_PER_SECOND
    gap_us = int(gap_s * MICROS_PER_SECOND)
    us = F.unix_micros("t")
    df = events.select(*keys, us.alias("us"), _chunk(us, chunk_us).alias("chunk"))
    w = Window.partitionBy(*keys, "chunk").orderBy("us")
    prev = F.lag("us").over(w)
    df = df.withColumn("new", F.when(prev.isNull() | (F.col("us") - prev > gap_us), 1).otherwise(0))
    df = df.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (df.groupBy(*keys, "chunk", "sid")
            .agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"),
                 F.count(F.lit(1)).alias("n"))
            .select(*keys, F.timestamp_micros("start_us").alias("session_start"),
                    F.timestamp_micros("end_us").alias("session_end"), "n"))


def merge_sessions(pieces: DataFrame, keys: list[str], gap_s: float) -> DataFrame:
    """Merge session pieces of each key whose spans overlap or lie at most `gap_s` apart.

    Pieces may come from different chunks or batches and may overlap in time;
    the result equals sessionising all their events at once.
    """
    gap_us = int(gap_s * MICROS_PER_SECOND)
    df = pieces.select(*keys, F.unix_micros("session_start").alias("s"),
                       F.unix_micros("session_end").alias("e"), "n")
    w = Window.partitionBy(*keys).orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("new", F.when(prev_end.isNull() | (F.col("s") - prev_end > gap_us), 1)
                       .otherwise(0))
    df = df.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (df.groupBy(*keys, "sid")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
            .select(*keys, F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros("e").alias("session_end"), F.col("n").cast("long").alias("n")))
