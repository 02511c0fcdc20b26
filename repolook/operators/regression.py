"""Linear-regression monitoring over labelled sample lines ``x1,x2,x3,x4#y``.

For a model with weights w and bias b, each sample has the error
e = w.x + b - y; a batch reports grad_w = mean(e x), grad_b = mean(e) and
loss = mean(e^2) / 2.  Weights enter the plans as literals, so every
per-sample term is a fused column expression and every batch is one
two-phase aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.parse import is_finite, is_number_text
from repolook.functions.timecols import batch_start, utc_day
from repolook.session import ship_package

DIM = 4
# The producers' generating model: y = 2 x1 + 3 x2 - x3 + 4.5 x4 + 10 + N(0, 0.5^2).
TRUE_WEIGHTS = (2.0, 3.0, -1.0, 4.5)
TRUE_BIAS = 10.0
NOISE_SD = 0.5
# The learning rate the monitor declares.
DECLARED_RATE = 1e-5
ZERO_WEIGHTS = (0.0, 0.0, 0.0, 0.0)

ERRORS = ("no_label", "not_number", "not_finite", "dimension")


def parse_samples(lines: DataFrame, dim: int = DIM, keep: tuple[str, ...] = ("line_id", "producer_id", "recv_at")) -> DataFrame:
    """Parse distinct sample lines; bad lines get a reason instead of failing the batch.

    `keep` names the columns that are passed on beside `features`, `label` and `error`.
    Checks, first failure wins: no '#' (no_label); a field that is not a decimal
    number, NaN or Infinity (not_number); a NaN or infinite value, overflow
    included (not_finite); not exactly `dim` features (dimension).
    """
    value = F.col("value")
    hpos = F.locate("#", value)
    feats = F.transform(F.split(value.substr(F.lit(1), hpos - F.lit(1)), ",", -1), lambda x: F.trim(x))
    label_txt = F.trim(value.substr(hpos + F.lit(1), F.length(value) + F.lit(1)))
    df = lines.select(*keep,
                      F.concat(feats, F.array(label_txt)).alias("_fields"),
                      F.size(feats).alias("_dim"), (hpos > 0).alias("_has_label"))
    numeric = F.forall("_fields", lambda x: is_number_text(x))
    values = F.transform("_fields", lambda x: x.try_cast("double"))
    df = df.withColumn("_vals", F.when(F.col("_has_label") & numeric, values))
    finite = F.forall("_vals", lambda v: is_finite(v))
    error = (F.when(~F.col("_has_label"), "no_label")
             .when(~numeric, "not_number")
             .when(~finite, "not_finite")
             .when(F.col("_dim") != dim, "dimension"))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    return df.select(*keep,
                     F.when(ok, F.slice("_vals", 1, dim)).alias("features"),
                     F.when(ok, F.element_at("_vals", dim + 1)).alias("label"),
                     "error")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


def feature_cols(dim: int = DIM) -> list[Column]:
    return [F.col("features")[j] for j in range(dim)]


def error_term(weights, bias: float) -> Column:
    """e = w.x + b - y with literal weights, unrolled so it compiles to plain arithmetic."""
    xs = feature_cols(len(weights))
    pred = F.lit(float(bias))
    for w, x in zip(weights, xs):
        pred = pred + F.lit(float(w)) * x
    return pred - F.col("label")


GRADIENT_FIELDS = ("n", "grad_w", "grad_b", "loss")


def gradient_aggs(e: Column, dim: int = DIM, keep: Column | None = None) -> list[Column]:
    """n, grad_w, grad_b and loss of one model as aggregate expressions."""
    xs = feature_cols(dim)

    def on(c):
        return c if keep is None else F.when(keep, c)

    n = F.count(F.lit(1)) if keep is None else F.count(F.when(keep, F.lit(1)))
    return [n.alias("n"),
            F.array(*[F.avg(on(e * x)) for x in xs]).alias("grad_w"),
            F.avg(on(e)).alias("grad_b"),
            (F.avg(on(e * e)) / 2).alias("loss")]


def batch_gradient(samples: DataFrame, weights=ZERO_WEIGHTS, bias: float = 0.0,
                   seconds: int = 2) -> DataFrame:
    """Per arrival batch of `seconds`, the mean gradient and loss at fixed weights."""
    e = error_term(weights, bias)
    return (samples.groupBy(batch_start(F.col("recv_at"), seconds).alias("batch_start"))
            .agg(*gradient_aggs(e, len(weights))))


def evaluable_models(models: DataFrame, dim: int = DIM) -> DataFrame:
    return models.filter((F.size("weights") == dim) & F.col("bias").isNotNull())


def unevaluable_models(models: DataFrame, dim: int = DIM) -> DataFrame:
    """Registered models the monitor cannot evaluate, with the reason."""
    reason = (F.when(F.size("weights") != dim, F.lit(f"needs {dim} weights"))
              .when(F.col("bias").isNull(), F.lit("no bias")))
    return models.select("model_id", "name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def gradient_by_model(samples: DataFrame, models: DataFrame, group_col: Column, group_name: str,
                      dim: int = DIM) -> DataFrame:
    """Gradient and loss of every evaluable model per group, from one scan of the samples.

    A scan yields each group's mean products of features and of residuals under the
    producers' true model.  A model that differs from it by d has the residual r + d.z with
    z = (x, 1), so its means follow from these few numbers, however many models there are.
    """
    z = [*feature_cols(dim), F.lit(1.0)]
    r = error_term(TRUE_WEIGHTS, TRUE_BIAS)
    moments = samples.groupBy(group_col.alias(group_name)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("rr"),
        *[F.avg(r * z[i]).alias(f"r{i}") for i in range(dim + 1)],
        *[F.avg(z[i] * z[j]).alias(f"z{i}_{j}") for i in range(dim + 1) for j in range(i, dim + 1)])
    known = evaluable_models(models, dim).select(
        F.col("model_id").cast("long").alias("model_id"),
        *[(F.col("weights")[i] - F.lit(TRUE_WEIGHTS[i])).alias(f"d{i}") for i in range(dim)],
        (F.col("bias") - F.lit(TRUE_BIAS)).alias(f"d{dim}"))
    # One row for each model and group is what is asked for.
    both = known.crossJoin(moments)
    means = []
    for i in range(dim + 1):
        mean = F.col(f"r{i}")
        for j in range(dim + 1):
            mean = mean + F.col(f"d{j}") * F.col(f"z{min(i, j)}_{max(i, j)}")
        means.append(mean)
    loss = F.col("rr")
    for i in range(dim + 1):
        loss = loss + F.col(f"d{i}") * (F.col(f"r{i}") + means[i])
    return both.select("model_id", group_name, "n", F.array(*means[:dim]).alias("grad_w"),
                       means[dim].alias("grad_b"), (loss / 2).alias("loss"))


def model_params(models: DataFrame, model_id: int) -> tuple[list[float], float]:
    row = models.filter(F.col("model_id") == model_id).select("weights", "bias").first()
    if row is None:
        raise ValueError(f"model {model_id} is not registered")
    return [float(v) for v in row.weights], float(row.bias if row.bias is not None else 0.0)


def best_model_per_day(by_model: DataFrame) -> DataFrame:
    return (by_model.groupBy("day")
            .agg(F.min_by(F.struct("model_id", "loss"), F.struct("loss", "model_id")).alias("best"),
                 F.count(F.lit(1)).alias("n_models"))
            .select("day", "best.model_id", "best.loss", "n_models"))


def linear_residuals(samples: DataFrame, weights, bias: float) -> DataFrame:
    e = error_term(weights, bias)
    xs = feature_cols(len(weights))
    return samples.select("line_id", (e + F.col("label")).alias("prediction"), e.alias("residual"),
                          F.array(*[e * x for x in xs]).alias("grad_w"), (e * e / 2).alias("half_sq_error"))


def residual_outliers(samples: DataFrame, weights, bias: float, limit: float = 4 * NOISE_SD) -> DataFrame:
    e = error_term(weights, bias)
    return (samples.select("line_id", "producer_id", "recv_at", e.alias("residual"))
            .filter(F.abs("residual") > F.lit(limit)))


def feature_sums(samples: DataFrame, by: str = "producer_id", dim: int = DIM) -> DataFrame:
    xs = feature_cols(dim)
    y = F.col("label")
    return (samples.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in xs]).alias("feature_sum"),
                 F.sum(y).alias("label_sum"), F.sum(y * y).alias("label_sq_sum")))


def feature_stats(samples: DataFrame, dim: int = DIM) -> DataFrame:
    cols = [(f"x{j + 1}", F.col("features")[j]) for j in range(dim)] + [("y", F.col("label"))]
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, c in cols:
        aggs += [F.avg(c).alias(f"{name}__mean"), F.stddev_samp(c).alias(f"{name}__sd"),
                 F.min(c).alias(f"{name}__min"), F.max(c).alias(f"{name}__max")]
    wide = samples.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("variable"), F.col("n"), F.col(f"{name}__mean").alias("mean"),
                 F.col(f"{name}__sd").alias("stddev"), F.col(f"{name}__min").alias("min"),
                 F.col(f"{name}__max").alias("max"))
        for name, _ in cols]))
    return wide.select(rows.alias("r")).select("r.*")


def batch_counts(parsed: DataFrame, seconds: int = 2) -> DataFrame:
    ok = F.col("error").isNull()
    return (parsed.groupBy(batch_start(F.col("recv_at"), seconds).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(ok, 1)).alias("n_accepted"),
                 F.count(F.when(~ok, 1)).alias("n_rejected")))


def reject_rates(parsed: DataFrame) -> DataFrame:
    err = F.col("error")
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.count(err).alias("n_rejected")]
    aggs += [F.count(F.when(err == e, 1)).alias(f"n_{e}") for e in ERRORS]
    return (parsed.groupBy("producer_id", utc_day(F.col("recv_at")).alias("day")).agg(*aggs)
            .withColumn("reject_share", F.col("n_rejected") / F.col("n_lines")))


def label_quantiles(samples: DataFrame, probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                    accuracy: int = 100_000) -> DataFrame:
    qs = [float(q) for q in probabilities]
    return (samples.agg(F.percentile_approx("label", qs, accuracy).alias("v"))
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value"))


# ---------------------------------------------------------------- sufficient statistics

def moment_aggs(dim: int = DIM) -> list[Column]:
    """Sums that determine every linear model's gradient and loss on a set of samples:
    n, sum x, sum x x^T (upper triangle), sum x y, sum y, sum y^2."""
    xs = feature_cols(dim)
    y = F.col("label")
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.sum(x).alias(f"sx{j}") for j, x in enumerate(xs)]
    aggs += [F.sum(xs[j] * xs[k]).alias(f"sxx{j}_{k}") for j in range(dim) for k in range(j, dim)]
    aggs += [F.sum(x * y).alias(f"sxy{j}") for j, x in enumerate(xs)]
    aggs += [F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    return aggs


def moments_to_system(row, dim: int = DIM):
    """(M, q, syy, n) with M the augmented Gram matrix [[XtX, Xt1], [1tX, n]] and q = [Xty, 1ty]."""
    def get(k):
        return row[k]

    n = float(get("n"))
    m = np.zeros((dim + 1, dim + 1))
    for j in range(dim):
        for k in range(j, dim):
            m[j, k] = m[k, j] = float(get(f"sxx{j}_{k}"))
        m[j, dim] = m[dim, j] = float(get(f"sx{j}"))
    m[dim, dim] = n
    q = np.array([float(get(f"sxy{j}")) for j in range(dim)] + [float(get("sy"))])
    return m, q, float(get("syy")), n


def loss_at(m, q, syy, n, v):
    return float((v @ m @ v - 2 * v @ q + syy) / (2 * n))


def least_squares(samples: DataFrame, dim: int = DIM) -> DataFrame:
    """Exact least-squares weights and bias from one aggregation; rmse from a second pass."""
    spark = samples.sparkSession
    row = samples.agg(*moment_aggs(dim)).first()
    if row is None or not row["n"]:
        return spark.createDataFrame([], "n bigint, weights array<double>, bias double, rmse double")
    m, q, _, n = moments_to_system(row, dim)
    v = np.linalg.lstsq(m, q, rcond=None)[0]
    w, b = [float(x) for x in v[:dim]], float(v[dim])
    mse = samples.agg(F.avg(error_term(w, b) ** 2)).first()[0]
    return spark.createDataFrame([(int(n), w, b, math.sqrt(mse))],
                                 "n bigint, weights array<double>, bias double, rmse double")


def batch_gradient_descent(samples: DataFrame, steps: int = 100, rate: float = DECLARED_RATE,
                           dim: int = DIM) -> DataFrame:
    """Full-batch gradient descent from zero.

    The gradient is linear in (w, b): grad = (M v - q) / n with M and q the
    augmented moment sums.  One aggregation gathers them, after which every
    step is exact 5 x 5 arithmetic instead of another pass over the samples.
    """
    spark = samples.sparkSession
    row = samples.agg(*moment_aggs(dim)).first()
    schema = "step int, weights array<double>, bias double, loss double"
    if row is None or not row["n"]:
        return spark.createDataFrame([], schema)
    m, q, syy, n = moments_to_system(row, dim)
    v = np.zeros(dim + 1)
    out = []
    for step in range(1, steps + 1):
        loss = loss_at(m, q, syy, n, v)
        v = v - rate * (m @ v - q) / n
        out.append((step, [float(x) for x in v[:dim]], float(v[dim]), loss))
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- generated samples

def _uniform(seed: int, stream: int, key: Column) -> Column:
    """A uniform on [0, 1) from a 64-bit hash of (seed, stream, key): same value for any partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def generate_samples(ids: DataFrame, seed: int = 42, weights=TRUE_WEIGHTS, bias: float = TRUE_BIAS,
                     sd: float = NOISE_SD, low: float = -100.0, high: float = 100.0,
                     id_col: str = "line_id") -> DataFrame:
    """One labelled sample per id: features uniform on [low, high), label = w.x + b + N(0, sd^2).

    The noise is Box-Muller over two more hashed uniforms.
    """
    key = F.col(id_col)
    xs = [F.lit(low) + F.lit(high - low) * _uniform(seed, j, key) for j in range(len(weights))]
    u1 = F.lit(1.0) - _uniform(seed, 100, key)
    u2 = _uniform(seed, 101, key)
    noise = F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    df = ids.select(id_col, F.array(*xs).alias("features"), noise.alias("_noise"))
    label = F.lit(float(bias))
    for j, w in enumerate(weights):
        label = label + F.lit(float(w)) * F.col("features")[j]
    df = df.withColumn("label", label + F.col("_noise"))
    value = F.concat(F.array_join(F.transform("features", lambda x: x.cast("string")), ","),
                     F.lit("#"), F.col("label").cast("string"))
    return df.select(id_col, "features", "label", value.alias("value"))


def sampled_gradient(samples: DataFrame, fraction: float = 0.01, seed: int = 7,
                     weights=ZERO_WEIGHTS, bias: float = 0.0) -> DataFrame:
    """Daily gradient estimated from a Bernoulli sample of `fraction`; the draw hashes line_id."""
    keep = _uniform(seed, 0, F.col("line_id")) < F.lit(fraction)
    e = error_term(weights, bias)
    aggs = gradient_aggs(e, len(weights), keep=F.col("_keep"))
    return (samples.withColumn("_keep", keep)
            .groupBy(utc_day(F.col("recv_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_total"), *aggs)
            .withColumnRenamed("n", "n_sampled")
            .filter(F.col("n_sampled") > 0)
            .select("day", "n_total", "n_sampled", "grad_w", "grad_b", "loss"))


# ---------------------------------------------------------------- rendering

def gradient_report_line(grad_b: Column, grad_w: Column, loss: Column) -> Column:
    """'Grad: gB: <gb> gW: <g1> <g2> <g3> <g4> error = <loss>', doubles in Java notation."""
    return F.concat(F.lit("Grad: gB: "), grad_b.cast("string"), F.lit(" gW: "),
                    F.array_join(F.transform(grad_w, lambda g: g.cast("string")), " "),
                    F.lit(" error = "), loss.cast("string"))


def gram_sums(dim: int = DIM) -> list[Column]:
    """Sums of all products of two of u = (x..., 1, r), with r the error under the producers' true model.

    They determine every linear model's gradient and loss on a set of samples: for a model that differs from the true one by d,
    the error is (d, 1) . u.
    """
    u = [*feature_cols(dim), F.lit(1.0), error_term(TRUE_WEIGHTS, TRUE_BIAS)]
    return [F.sum(u[i] * u[j]) for i in range(dim + 2) for j in range(i, dim + 2)]


def gram_matrices(sums: np.ndarray, dim: int = DIM) -> np.ndarray:
    """The symmetric matrices of rows of `gram_sums`."""
    rows, columns = np.triu_indices(dim + 2)
    found = np.zeros((len(sums), dim + 2, dim + 2))
    found[:, rows, columns] = found[:, columns, rows] = sums
    return found


BACKTEST_SCHEMA = "day date, n_train long, n_test long, weights array<double>, bias double, loss double"


def backtest(samples: DataFrame, least: int = 100, dim: int = DIM) -> DataFrame:
    """For each day, the least-squares model of all earlier days and its loss on the day's own samples.

    One scan yields each day's sums of products, and running sums over the days every day's training set.  A model is
    found as the difference from the producers' true one, which keeps the small residuals exact.  With
    fewer than `least` earlier samples there is none.
    """
    ship_package(samples.sparkSession)
    days = samples.groupBy(utc_day(F.col("recv_at")).alias("day")).agg(F.array(*gram_sums(dim)).alias("own"))
    # One row for each day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    size = (dim + 2) * (dim + 3) // 2
    days = days.select("day", "own", F.array(*[F.coalesce(F.sum(F.col("own")[i]).over(earlier), F.lit(0.0)) for i in range(size)]).alias("past"))
    true = np.array([*TRUE_WEIGHTS, TRUE_BIAS])

    def fit(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                own, past = gram_matrices(np.stack([row.own, row.past]), dim)
                n_train, n_test, weights, bias, loss = int(past[dim, dim]), int(own[dim, dim]), None, None, None
                if n_train >= least:
                    d = np.linalg.lstsq(past[:-1, :-1], -past[:-1, -1], rcond=None)[0]
                    loss = float(np.append(d, 1) @ own @ np.append(d, 1)) / n_test / 2
                    weights, bias = (true + d)[:dim].tolist(), float((true + d)[dim])
                out.append((row.day, n_train, n_test, weights, bias, loss))
            yield pd.DataFrame(out, columns=["day", "n_train", "n_test", "weights", "bias", "loss"])

    return days.mapInPandas(fit, BACKTEST_SCHEMA)
