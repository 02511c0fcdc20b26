"""The service's own bias-free sigmoid network: a = s(W1 x), o = s(W2 a), s(z) = 1 / (1 + e^-z).

Small fixed networks are scored with unrolled column expressions, so scoring
stays in generated JVM code.  Back-propagation over a table runs NumPy on
Arrow batches inside each task and emits one partial sum per weight and task;
Spark then sums those partials by weight, so no task ever holds more than its
own rows and the driver receives only model-sized vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolook.functions import encode
from repolook.session import ship_package

# Fewer rows are not worth a gradient of their own.
ROWS_PER_TASK = 1024
GRADIENT_SCHEMA = "layer int, idx int, value double"


def standin_weights() -> tuple[np.ndarray, np.ndarray]:
    """A fixed 20 x 8 x 16 stand-in network for checking the scoring and training paths:
    W1[h][i] = ((27h + 5i + 3hi) mod 41 - 20) / 512, W2[k][h] = ((13k + 29h + 5kh) mod 37 - 18) / 16."""
    h, i = np.meshgrid(np.arange(8), np.arange(20), indexing="ij")
    w1 = ((27 * h + 5 * i + 3 * h * i) % 41 - 20) / 512.0
    k, h2 = np.meshgrid(np.arange(16), np.arange(8), indexing="ij")
    w2 = ((13 * k + 29 * h2 + 5 * k * h2) % 37 - 18) / 16.0
    return w1, w2


def weights_frame(spark, w1: np.ndarray, w2: np.ndarray) -> DataFrame:
    """A network's weights as rows (layer, out_idx, in_idx, weight)."""
    rows = [(1, int(o), int(i), float(w1[o, i])) for o in range(w1.shape[0]) for i in range(w1.shape[1])]
    rows += [(2, int(o), int(i), float(w2[o, i])) for o in range(w2.shape[0]) for i in range(w2.shape[1])]
    return spark.createDataFrame(rows, "layer int, out_idx int, in_idx int, weight double")


def one_hot(index: Column, n: int) -> Column:
    """array<int> of length `n` with 1 at `index` and 0 elsewhere: the target of one class."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == index).cast("int"))


def _sigmoid_col(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_columns(df: DataFrame, inputs: list[Column], w1: np.ndarray, w2: np.ndarray,
                  decimals: int = 9) -> DataFrame:
    """Add top_class and top_score for a small network given as literal weights.

    Outputs equal after rounding to `decimals` places tie, and the lowest index wins.
    """
    n_hidden, n_in = w1.shape
    n_out = w2.shape[0]
    df = df.select("*", *[c.alias(f"_x{i}") for i, c in enumerate(inputs)])
    hidden = []
    for h in range(n_hidden):
        z = F.lit(0.0)
        for i in range(n_in):
            if w1[h, i] != 0:
                z = z + F.lit(float(w1[h, i])) * F.col(f"_x{i}")
        hidden.append(_sigmoid_col(z).alias(f"_a{h}"))
    df = df.select("*", *hidden)
    outs = []
    for k in range(n_out):
        z = F.lit(0.0)
        for h in range(n_hidden):
            if w2[k, h] != 0:
                z = z + F.lit(float(w2[k, h])) * F.col(f"_a{h}")
        outs.append(_sigmoid_col(z).alias(f"_o{k}"))
    df = df.select("*", *outs)
    rounded = F.array(*[F.round(F.col(f"_o{k}"), decimals) for k in range(n_out)])
    df = df.withColumn("_r", rounded)
    df = df.withColumn("top_class", (F.array_position("_r", F.array_max("_r")) - 1).cast("int"))
    df = df.withColumn("top_score", F.greatest(*[F.col(f"_o{k}") for k in range(n_out)]))
    drop = ([f"_x{i}" for i in range(n_in)] + [f"_a{h}" for h in range(n_hidden)]
            + [f"_o{k}" for k in range(n_out)] + ["_r"])
    return df.drop(*drop)


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _partial_gradients(x_col: str, target_col: str, n_out: int, bc):
    """A mapInPandas function: per task, summed weight steps and loss of its rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w1, w2 = bc.value
        g1 = np.zeros_like(w1)
        g2 = np.zeros_like(w2)
        loss = 0.0
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[x_col].to_numpy()).astype(np.float64)
            t = np.zeros((len(pdf), n_out))
            t[np.arange(len(pdf)), pdf[target_col].to_numpy().astype(np.int64)] = 1.0
            a = _sigmoid(x @ w1.T)
            o = _sigmoid(a @ w2.T)
            d2 = (t - o) * o * (1.0 - o)
            d1 = a * (1.0 - a) * (d2 @ w2)
            g2 += d2.T @ a
            g1 += d1.T @ x
            loss += 0.5 * float(((t - o) ** 2).sum())
            n += len(pdf)
        if n == 0:
            return
        parts = [pd.DataFrame({"layer": 0, "idx": [0, 1], "value": [float(n), loss]}),
                 pd.DataFrame({"layer": 1, "idx": np.arange(g1.size), "value": g1.ravel()}),
                 pd.DataFrame({"layer": 2, "idx": np.arange(g2.size), "value": g2.ravel()})]
        out = pd.concat(parts, ignore_index=True)
        out["layer"] = out["layer"].astype("int32")
        out["idx"] = out["idx"].astype("int32")
        yield out

    return run


def gradient_sums(rows: DataFrame, w1: np.ndarray, w2: np.ndarray, x_col: str = "x",
                  target_col: str = "target") -> DataFrame:
    """Summed back-propagation steps over all rows: (layer, idx, value).

    Layer 0 holds the row count (idx 0) and the summed loss (idx 1); layers 1
    and 2 hold the summed steps of W1 and W2, flattened row-major.
    """
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast((w1, w2))
    fn = _partial_gradients(x_col, target_col, w2.shape[0], bc)
    partials = rows.select(x_col, target_col).mapInPandas(fn, GRADIENT_SCHEMA)
    return partials.groupBy("layer", "idx").agg(F.sum("value").alias("value"))


def gradient_step(rows: DataFrame, w1: np.ndarray, w2: np.ndarray, x_col: str = "x",
                  target_col: str = "target") -> DataFrame:
    """One averaged step as rows (layer, out_idx, in_idx, weight, step, new_weight, loss)."""
    spark = rows.sparkSession
    sums = gradient_sums(rows, w1, w2, x_col, target_col)
    totals = {r.idx: r.value for r in sums.filter(F.col("layer") == 0).collect()}
    n = F.lit(totals.get(0, float("nan")))
    loss = F.lit(totals.get(1, float("nan"))) / n
    n_in = w1.shape[1]
    n_hidden = w2.shape[1]
    steps = sums.filter(F.col("layer") > 0).select(
        "layer",
        F.when(F.col("layer") == 1, F.floor(F.col("idx") / n_in)).otherwise(F.floor(F.col("idx") / n_hidden))
        .cast("int").alias("out_idx"),
        F.when(F.col("layer") == 1, F.col("idx") % n_in).otherwise(F.col("idx") % n_hidden)
        .cast("int").alias("in_idx"),
        F.col("value").alias("step_sum"))
    weights = weights_frame(spark, w1, w2)
    return (weights.join(steps, ["layer", "out_idx", "in_idx"])
            .select("layer", "out_idx", "in_idx", "weight",
                    (F.col("step_sum") / n).alias("step"),
                    (F.col("weight") + F.col("step_sum") / n).alias("new_weight"),
                    loss.alias("loss")))


def scaled_codes(text: Column) -> Column:
    """The 20 character codes as inputs near zero, where sigmoid units still react: code 80 is 0, and 20 codes are 1."""
    return F.transform(encode.codes(text), lambda c: (F.least(c, F.lit(127)).cast("double") - 80) / 20)


def fit_sigmoid_network(rows: DataFrame, n_in: int, n_hidden: int, n_out: int, steps: int = 200, rate: float = 0.05,
                        seed: int = 7, x_col: str = "x", target_col: str = "target", max_weights: int = 4_000_000):
    """Train by repeated averaged back-propagation steps over all rows.

    The squared error of a row's own class counts `n_out` times: otherwise the many other classes, whose output should
    be zero, soon switch all outputs off.  Every weight takes steps of its own length, by the running means of its
    gradient and of its square.  The driver receives one gradient, the size of the network, from each of at most as many tasks as
    there are cores.  Returns (w1, w2, history), history being (step, loss before the step).
    Refuses a network with more than `max_weights` weights.
    """
    size = n_hidden * n_in + n_out * n_hidden
    if size > max_weights:
        raise ValueError(f"network of {size} weights exceeds the limit of {max_weights}")
    context = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 2 / np.sqrt(n_in), (n_hidden, n_in)), rng.normal(0, 1 / np.sqrt(n_hidden), (n_out, n_hidden))]

    def gradients(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w1, w2 = shared.value
            g1, g2, loss, n = np.zeros_like(w1), np.zeros_like(w2), 0.0, 0
            for batch in batches:
                x = batch.column(0).flatten().to_numpy().reshape(-1, n_in)
                own = np.arange(len(x)), batch.column(1).to_numpy()
                a = _sigmoid(x @ w1.T)
                o = _sigmoid(a @ w2.T)
                error = o.copy()
                error[own] -= 1
                loss += 0.5 * float((error ** 2).sum())
                error[own] *= n_out
                d2 = error * o * (1 - o)
                g2 += d2.T @ a
                g1 += (a * (1 - a) * (d2 @ w2)).T @ x
                n += len(x)
            yield pa.RecordBatch.from_pydict({"n": [n], "loss": [loss], "g1": [g1.tobytes()], "g2": [g2.tobytes()]})
        return run

    tasks = min(context.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)
    data = rows.select(F.col(x_col).cast("array<double>"), F.col(target_col).cast("long")).repartition(tasks).persist()
    history, mean, square = [], [0.0, 0.0], [0.0, 0.0]
    try:
        for step in range(1, steps + 1):
            shared = context.broadcast(tuple(weights))
            found = data.mapInArrow(gradients(shared), "n long, loss double, g1 binary, g2 binary").collect()
            shared.destroy()
            n = sum(r.n for r in found)
            if not n:
                break
            history.append((step, sum(r.loss for r in found) / n))
            for i, part in enumerate(("g1", "g2")):
                g = sum(np.frombuffer(r[part]) for r in found).reshape(weights[i].shape) / n
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-12)
    finally:
        data.unpersist()
    return weights[0], weights[1], history


def layers_frame(spark, w1: np.ndarray, w2: np.ndarray) -> DataFrame:
    """A network as a table of two rows, to be saved."""
    return spark.createDataFrame([(i, *w.shape, w.ravel().tolist()) for i, w in ((1, w1), (2, w2))],
                                 "layer int, n_out int, n_in int, weights array<double>")


def layers_of(saved: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    w1, w2 = (np.array(r.weights).reshape(r.n_out, r.n_in) for r in saved.orderBy("layer").collect())
    return w1, w2


def top_class_scores(df: DataFrame, w1: np.ndarray, w2: np.ndarray, x_col: str = "x") -> DataFrame:
    """Top class and score of each row for a large network, computed inside the task so the
    per-class scores never leave it.  Adds class_id and score."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast((w1, w2))
    schema = T.StructType(df.schema.fields + [T.StructField("class_id", T.IntegerType()),
                                              T.StructField("score", T.DoubleType())])

    def run(batches):
        a1, a2 = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[x_col].to_numpy()).astype(np.float64)
            o = _sigmoid(_sigmoid(x @ a1.T) @ a2.T)
            best = o.argmax(axis=1)
            pdf = pdf.assign(class_id=best.astype("int32"), score=o[np.arange(len(o)), best])
            yield pdf

    return df.mapInPandas(run, schema)


def code_inputs(text: Column) -> list[Column]:
    return encode.code_columns(F.lower(text))
