"""Online gradient descent over time-ordered batches, kept so that late samples stay cheap.

One step per batch takes the weights v to v - rate * gradient, an affine map of v.  Maps of following batches
multiply to one map.  Each day keeps, for every batch, the product of the maps before it,
and the product of the whole day.  The weights at any batch follow from the day's first
weights, and those from one small matrix for each earlier day.  A late sample changes the maps of its
own day only; no other day is read or written again.

Weights are held as their difference from the producers' true model, and samples by sums of
products with their residuals under it, so losses near the optimum keep their digits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from repolook.operators.regression import DIM, TRUE_BIAS, TRUE_WEIGHTS, gram_matrices
from repolook.session import ship_package

TRAJECTORY_SCHEMA = "batch_start timestamp, n bigint, loss double, weights array<double>, bias double"
STEPS_SCHEMA = "day date, batch_start timestamp, sums array<double>, before array<double>"
TRUE = np.array([*TRUE_WEIGHTS, TRUE_BIAS])


def day_steps(sums: DataFrame, rate: float, dim: int = DIM) -> DataFrame:
    """Per batch, the product of the maps of all earlier batches of its day, and after the last batch that of the whole day.

    sums: `day`, `batch_start` and `sums` (see `regression.gram_sums`).  The last row of a day has no `sums`.
    A day is one task's work and has at most as many rows as it has batches, however many samples there are.
    """
    ship_package(sums.sparkSession)

    def run(batches):
        day, product, last = None, None, None
        for pdf in batches:
            out = []
            grams = gram_matrices(np.stack(pdf["sums"]), dim)
            steps = np.tile(np.eye(dim + 2), (len(pdf), 1, 1))
            steps[:, :dim + 1] -= rate * grams[:, :dim + 1] / grams[:, dim, dim][:, None, None]
            for i, row in enumerate(pdf.itertuples(index=False)):
                if row.day != day:
                    if day is not None:
                        out.append((day, last, None, product.ravel()))
                    day, product = row.day, np.eye(dim + 2)
                out.append((day, row.batch_start, row.sums, product.ravel()))
                product, last = steps[i] @ product, row.batch_start
            yield pd.DataFrame(out, columns=["day", "batch_start", "sums", "before"])
        if day is not None:
            yield pd.DataFrame([(day, last, None, product.ravel())], columns=["day", "batch_start", "sums", "before"])

    return sums.repartition("day").sortWithinPartitions("day", "batch_start").select("day", "batch_start", "sums").mapInPandas(run, STEPS_SCHEMA)


def day_starts(steps: DataFrame, start=None, dim: int = DIM) -> tuple[dict, np.ndarray]:
    """The state at the start of every day and after the last one, chained from one product for each day."""
    state = np.append((np.zeros(dim + 1) if start is None else np.asarray(start, float)) - TRUE, 1.0)
    starts = {}
    for row in steps.where("sums IS NULL").select("day", "before").orderBy("day").collect():
        starts[row.day] = state
        state = np.array(row.before).reshape(dim + 2, dim + 2) @ state
    return starts, state


def trajectory(steps: DataFrame, rate: float, start=None, dim: int = DIM) -> DataFrame:
    """Weights after each batch, and the loss before its step, from the output of `day_steps`; `start` is (w..., b), by default zero."""
    ship_package(steps.sparkSession)
    starts, _ = day_starts(steps, start, dim)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            grams = gram_matrices(np.stack(pdf["sums"]), dim)
            n = grams[:, dim, dim]
            before = np.stack(pdf["before"]).reshape(-1, dim + 2, dim + 2) @ np.stack([starts[d] for d in pdf["day"]])[:, :, None]
            pull = grams @ before
            loss = (before.transpose(0, 2, 1) @ pull)[:, 0, 0] / n / 2
            after = before[:, :dim + 1, 0] - rate * pull[:, :dim + 1, 0] / n[:, None] + TRUE
            yield pd.DataFrame({"batch_start": pdf["batch_start"], "n": n.astype("int64"), "loss": loss,
                                "weights": list(after[:, :dim]), "bias": after[:, dim]})

    return steps.where("sums IS NOT NULL").mapInPandas(run, TRAJECTORY_SCHEMA)
