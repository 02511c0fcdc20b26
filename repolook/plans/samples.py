"""Plans over the sample producers' lines and the registered linear models."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from repolook.functions.timecols import utc_day
from repolook.operators import regression as reg
from repolook.sources.tables import read_table

GENERATOR_MODEL_ID = 2
ZERO_MODEL_ID = 1


def parsed_samples(spark: SparkSession, tables_dir: str):
    lines = read_table(spark, tables_dir, "sample_lines").dropDuplicates(["line_id"])
    return reg.parse_samples(lines)


def accepted_samples(spark, tables_dir):
    return reg.accepted(parsed_samples(spark, tables_dir))


def models(spark, tables_dir):
    return read_table(spark, tables_dir, "linear_models")


def parse_samples(spark, tables_dir):
    return parsed_samples(spark, tables_dir)


def batch_gradient(spark, tables_dir):
    return reg.batch_gradient(accepted_samples(spark, tables_dir))


def gradient_report_lines(spark, tables_dir):
    g = batch_gradient(spark, tables_dir)
    return g.select("batch_start", reg.gradient_report_line(F.col("grad_b"), F.col("grad_w"),
                                                            F.col("loss")).alias("line"))


def batch_gradient_by_model(spark, tables_dir):
    return reg.gradient_by_model(accepted_samples(spark, tables_dir), models(spark, tables_dir),
                                 utc_day(F.col("recv_at")), "day")


def unevaluable_models(spark, tables_dir):
    return reg.unevaluable_models(models(spark, tables_dir))


def best_model_per_day(spark, tables_dir):
    return reg.best_model_per_day(batch_gradient_by_model(spark, tables_dir))


def linear_residuals(spark, tables_dir):
    w, b = reg.model_params(models(spark, tables_dir), GENERATOR_MODEL_ID)
    return reg.linear_residuals(accepted_samples(spark, tables_dir), w, b)


def residual_outliers(spark, tables_dir):
    w, b = reg.model_params(models(spark, tables_dir), GENERATOR_MODEL_ID)
    return reg.residual_outliers(accepted_samples(spark, tables_dir), w, b)


def feature_sums(spark, tables_dir):
    return reg.feature_sums(accepted_samples(spark, tables_dir))


def sample_feature_stats(spark, tables_dir):
    return reg.feature_stats(accepted_samples(spark, tables_dir))


def fit_linear_least_squares(spark, tables_dir):
    return reg.least_squares(accepted_samples(spark, tables_dir))


def fit_linear_batch_gd(spark, tables_dir):
    return reg.batch_gradient_descent(accepted_samples(spark, tables_dir))


def sample_batch_counts(spark, tables_dir):
    return reg.batch_counts(parsed_samples(spark, tables_dir))


def producer_reject_rates(spark, tables_dir):
    return reg.reject_rates(parsed_samples(spark, tables_dir))


def generate_linear_samples(spark, tables_dir, seed: int = 42):
    ids = read_table(spark, tables_dir, "sample_lines").select("line_id").distinct()
    return reg.generate_samples(ids, seed)


def sampled_batch_gradient(spark, tables_dir):
    return reg.sampled_gradient(accepted_samples(spark, tables_dir))


def approx_label_quantiles(spark, tables_dir):
    return reg.label_quantiles(accepted_samples(spark, tables_dir))


def backtest_linear_model(spark, tables_dir):
    return reg.backtest(accepted_samples(spark, tables_dir))
