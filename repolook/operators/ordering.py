"""Order-dependent numbering without a single-partition window.

DataFrames are unordered, so file order must be an explicit column.  A global
`row_number()` would move every row into one task; instead the key range is
cut at approximate quantiles into buckets, rows are numbered inside each
bucket, and each bucket is shifted by the row counts of the buckets before it.
The bucket of a row is a pure function of its key, so every branch of the plan
agrees on it however often it is recomputed.  The per-bucket counts hold one
row per bucket, so broadcasting them is bounded by the bucket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_rows(df: DataFrame, order_by: list[str], name: str = "idx",
               num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based dense position of each row in `order_by` order.

    `order_by` is one numeric column that identifies rows uniquely.
    """
    if len(order_by) != 1:
        raise ValueError("index_rows orders by exactly one numeric column")
    key = F.col(order_by[0])
    n = int(num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    bounds = df.agg(F.percentile_approx(key, probs, 10_000)).first()[0] if probs else []
    bounds = sorted(set(bounds or []))
    keyed = df.withColumn("_bucket", _bucket_of(key, bounds, 0, len(bounds)))
    local = Window.partitionBy("_bucket").orderBy(key)
    keyed = keyed.withColumn("_local", F.row_number().over(local) - 1)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def _bucket_of(key, bounds: list, lo: int, hi: int):
    """The number of bounds below `key`, as a balanced tree of comparisons over bounds[lo:hi]."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key <= F.lit(bounds[mid]), _bucket_of(key, bounds, lo, mid)).otherwise(
        _bucket_of(key, bounds, mid + 1, hi))


def first_n(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first `n` rows in `order_by` order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
