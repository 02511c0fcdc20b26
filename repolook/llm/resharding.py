"""Resharding by minimum-cost flow: balance shards while moving as few bytes as possible.

Rows lie in old shards; the new shards should hold nearly equal bytes.  A flow network
with an edge from every old to every new shard, free where a shard keeps its own rows
and one per byte elsewhere, says how many bytes go where.  Each old shard, laid out in a
fixed order, is then cut at these amounts, and a row follows the range its middle
byte falls in.  The order within a shard is by hash block and key, so running sums are taken
per block and never over a whole shard.  Files are written for the shards that change;
those that keep exactly their old rows need no rewrite.

Defined cases: a row weighs its text's UTF-8 bytes (null: none) plus `ROW_BYTES`; rows
with equal keys are placed one by one; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolook.llm.common import read
from repolook.session import work_path

ROW_BYTES = 8
BLOCKS = 256


def minimum_cost_flow(supply: list[int], demand: list[int], cost) -> dict[tuple[int, int], int]:
    """Units to send from each supplier to each taker, at least total `cost(i, j)` per unit.

    Successive shortest paths over the two-sided network; `supply` and `demand` have equal sums.
    """
    left, wanted, flow = list(supply), list(demand), defaultdict(int)
    while any(left):
        distance = {("s", i): 0 for i, n in enumerate(left) if n}
        before: dict[tuple[str, int], tuple[str, int]] = {}
        queue = deque(distance)
        while queue:
            side, i = node = queue.popleft()
            edges = ([(("t", j), cost(i, j)) for j in range(len(demand))] if side == "s"
                     else [(("s", k), -cost(k, i)) for k in range(len(supply)) if flow[k, i]])
            for other, price in edges:
                if distance[node] + price < distance.get(other, float("inf")):
                    distance[other], before[other] = distance[node] + price, node
                    queue.append(other)
        end = min((("t", j) for j, n in enumerate(wanted) if n), key=distance.__getitem__)
        path = [end]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], wanted[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "t")])
        for a, b in steps:
            if a[0] == "s":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        wanted[end[1]] -= amount
    return {edge: n for edge, n in flow.items() if n}


def equal_parts(total: int, n: int) -> list[int]:
    return [total * (i + 1) // n - total * i // n for i in range(n)]


def reshard(rows: DataFrame, old_shard: Column, old_shards: int, new_shards: int, path: str,
            key: str = "doc_id", text: str = "text") -> list[int]:
    """Write `rows` into `path/shard=<n>` with equal bytes per shard; returns the shards whose rows changed."""
    placed = rows.select(
        F.col(key).alias("key"), F.col(text).alias("text"), old_shard.cast("int").alias("old"),
        F.pmod(F.xxhash64(F.lit("block"), key), F.lit(BLOCKS)).cast("int").alias("block"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"))
    blocks = {(r["old"], r["block"]): r["size"] for r in
              placed.groupBy("old", "block").agg(F.sum("size").alias("size")).collect()}
    sizes = [sum(n for (old, _), n in blocks.items() if old == i) for i in range(old_shards)]
    flow = minimum_cost_flow(sizes, equal_parts(sum(sizes), new_shards), lambda i, j: int(i != j))

    before, at = [], defaultdict(int)
    for (old, block), size in sorted(blocks.items()):
        before.append((old, block, at[old]))
        at[old] += size
    cuts, at = [], defaultdict(int)
    for (old, new), amount in sorted(flow.items()):
        cuts.append((old, new, at[old], at[old] + amount))
        at[old] += amount
    spark = rows.sparkSession
    ranges = defaultdict(list)
    for old, new, start, end in cuts:
        ranges[old].append((start, end, new))
    # One row for each old shard and block: its first byte, and the ranges of the shard.
    layout = spark.createDataFrame([(old, block, start, ranges[old]) for old, block, start in before],
                                   "old int, block int, before long, ranges array<struct<start: long, end: long, new: int>>")
    running = Window.partitionBy("old", "block").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    moved = (placed.withColumn("at", F.coalesce(F.sum("size").over(running), F.lit(0)))
             .join(F.broadcast(layout), ["old", "block"]).withColumn("at", F.col("at") + F.col("before"))
             .withColumn("shard", F.expr("filter(ranges, r -> at + size div 2 >= r.start and at + size div 2 < r.end)[0].new")))
    moved.select("key", "text", "old", "block", "at", "shard").write.partitionBy("shard").parquet(path)
    unchanged = {i for (i, j), n in flow.items() if i == j and n == sizes[i] and sum(
        m for (_, k), m in flow.items() if k == j) == n}
    return [j for j in range(new_shards) if j not in unchanged]


def read_shards(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """The written rows with `shard` and `slot`, their gapless place in it, and further `columns` of key and text."""
    rows = spark.read.schema("key long, text string, old int, block int, at long, shard int").parquet(path)
    rows = rows.select("key", "shard", "old", "block", "at", *columns)
    # Bounded by blocks and ranges, however many rows there are.
    piece = ["shard", "old", "block"]
    earlier = Window.partitionBy("shard").orderBy("old", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(piece).agg(F.count(F.lit(1)).alias("n")).select(
        *piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy(piece).orderBy("at", "key")) - 1
    return (rows.withColumn("local", local).join(F.broadcast(offsets), piece)
            .withColumn("slot", F.col("offset") + F.col("local")).drop("old", "block", "at", "local", "offset"))


def resharded_documents(spark: SparkSession, tables_dir: str, old_shards: int = 16, new_shards: int = 24) -> DataFrame:
    """Documents that lie in 16 shards by key, moved to 24 of nearly equal bytes and read back."""
    path = work_path(spark, "shards", uuid.uuid4().hex)
    reshard(read(spark, tables_dir, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)), old_shards, new_shards, path)
    found = read_shards(spark, path, (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return found.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
