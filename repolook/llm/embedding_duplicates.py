"""Near-duplicate vectors: spherical k-means cells, and cosines within cells.

Cell centres are fitted on a bounded sample.  Every vector joins its two nearest cells and
those almost as near as the second, up to `MOST_CELLS`, which keeps nearly all pairs at a
cell's border together.  A cell (of one label) is cut into
blocks of bounded size, and each pair of blocks is one matrix product in double
precision, so no task holds a whole cell.  A task returns, per vector, the number of its
links, and a link to the least vector it is connected with inside the task; pairs are
never listed.  A pair that shares several cells counts in the first of them.

Equal vectors of a label are compared once and counted as often as they occur.

Defined cases: vectors that are null, zero, or hold null or non-finite components, and
those without a label, are linked with nothing.  Vectors of other lengths than the most
common one of their block pair cannot occur together: length is part of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.common import map_batches, read, written
from repolook.llm.components import connected_components

LEAST_COSINE = 0.93
CELLS = 64
#: A vector joins further cells whose cosine is at most this much below that of its second one.
MARGIN = 0.03
MOST_CELLS = 8
SAMPLE = 20_000
BLOCK_ROWS = 1024


def units(vectors: list[list[float]]) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int = CELLS, rounds: int = 15) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their vectors."""
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def least_connected(similar: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean matrix, the first row of its component."""
    label = np.arange(len(similar))
    while True:
        new = np.where(similar, label, len(label)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def cells_of(cosines: np.ndarray) -> list[int]:
    """The cells a vector joins, in ascending order, from its cosines to all centres."""
    nearest = np.argsort(-cosines)[:MOST_CELLS]
    return sorted(nearest[cosines[nearest] >= cosines[nearest[:2][-1]] - MARGIN].tolist())


def meet(cells: list[list[int]]) -> np.ndarray:
    """Which pairs of rows have a cell in common."""
    rows = np.repeat(np.arange(len(cells)), [len(x) for x in cells])
    flat = np.array([c for x in cells for c in x], np.int64)
    marks = np.zeros((len(cells), int(flat.max(initial=0)) + 1), np.float32)
    marks[rows, flat] = 1
    return marks @ marks.T > 0


def compare(left: pa.Table, right: pa.Table, same: bool, least: float) -> pa.Table:
    """Links between two blocks: `(id, n_links, linked)` with one linked vector for each that has any."""
    def parts(t: pa.Table):
        return (t["id"].to_numpy(), t["copies"].to_numpy(), units(t["vector"].to_pylist()))

    ids, copies, vectors = parts(left)
    n = len(ids)
    if not same:
        b = parts(right)
        ids, copies, vectors = (np.concatenate([x, y]) for x, y in zip((ids, copies, vectors), b))
    similar = vectors @ vectors.T >= least
    if not same:
        similar[:n, :n] = similar[n:, n:] = False
    np.fill_diagonal(similar, False)
    # A pair that also meets in an earlier cell counts there.
    similar &= ~meet(left["before"].to_pylist() + ([] if same else right["before"].to_pylist()))
    links = similar @ copies
    rows = np.flatnonzero(similar.any(axis=1))
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), np.int64)
    label[order] = ids[order][least_connected(similar[np.ix_(order, order)])]
    return pa.table({"id": ids[rows], "n_links": links[rows].astype(np.int64), "linked": label[rows]})


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = LEAST_COSINE, cells: int = CELLS) -> DataFrame:
    """Per vector: key, `n_links`, `component_id` (the smallest key reachable by links) and `kept`."""
    spark = rows.sparkSession
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    good = rows.where(usable)
    nodes = written(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    share = min(1.0, SAMPLE / max(1, nodes.count()))
    by_length: dict[int, list] = {}
    for r in nodes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").toLocalIterator():
        by_length.setdefault(len(r["vector"]), []).append(r["vector"])
    centres = spark.sparkContext.broadcast({n: fit_cells(units(v), cells) for n, v in by_length.items()})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for v in batch.column("vector").to_pylist():
                known = centres.value.get(len(v))
                found = cells_of(known @ (np.array(v) / np.linalg.norm(v))) if known is not None else [0]
                near.append([{"cell": c, "before": found[:i]} for i, c in enumerate(found)])
            kind = pa.list_(pa.struct([("cell", pa.int32()), ("before", pa.list_(pa.int32()))]))
            yield batch.append_column("near", pa.array(near, kind))

    assigned = map_batches(nodes, assign, "label int, vector array<double>, id long, copies long,"
                           " near array<struct<cell: int, before: array<int>>>")
    cell = ["label", "length", "cell"]
    placed = written(assigned.select("label", F.size("vector").alias("length"), F.explode("near").alias("near"), "id", "copies",
                                     "vector").select("label", "length", "near.*", "id", "copies", "vector"), "cells")
    blocks = placed.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (placed.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")))

    def task(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[3].as_py(), key[4].as_py()
        mine = np.asarray(table["block"]) == low
        return compare(table.filter(pa.array(mine)), table.filter(pa.array(~mine)), low == high, least)

    found = written(dealt.groupBy(*cell, "low", "high").applyInArrow(task, "id long, n_links long, linked long"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    per_node = (nodes.join(found.groupBy("id").agg(F.sum("n_links").alias("n")), "id", "left")
                .join(components.withColumnRenamed("node", "id"), "id", "left")
                .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    linked = good.join(per_node, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id",
                                            (F.col("id") == F.col("component_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings; the smallest of each component is kept."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
