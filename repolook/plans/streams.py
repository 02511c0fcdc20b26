"""Stream jobs as queries: drain the tables folder as a stream, then read the result.

Outputs and checkpoints live under the session's shared folder, one set per
job and tables folder, so running a query again resumes its stream (finding
nothing new) and returns the same result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from repolook.plans import broker, lookup
from repolook.session import work_path
from repolook.sources import request_log as log_sink
from repolook.sources.request_log import folder_key
from repolook.sources.tables import read_table
from repolook.streaming import jobs


def _dirs(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    out = work_path(spark, "streams", name, folder_key(tables_dir))
    return out, f"{out}/_checkpoint"


def _seeded_log(spark, tables_dir, out):
    path = f"{out}/request_log"
    log_sink.seed_log(spark, read_table(spark, tables_dir, "request_log"), path)
    return path


def dedupe_stream(spark, tables_dir):
    out, ck = _dirs(spark, "dedupe_stream", tables_dir)
    jobs.run_dedupe(spark, tables_dir, out, ck)
    return jobs.dedupe_result(spark, out)


def request_rate_stream(spark, tables_dir):
    out, ck = _dirs(spark, "request_rate_stream", tables_dir)
    jobs.run_request_rate(spark, tables_dir, out, ck)
    return jobs.request_rate_result(spark, out)


def client_sessions_stream(spark, tables_dir):
    out, ck = _dirs(spark, "client_sessions_stream", tables_dir)
    jobs.run_client_sessions(spark, tables_dir, out, ck)
    return jobs.client_sessions_result(spark, out)


def top_names_hourly_stream(spark, tables_dir):
    out, ck = _dirs(spark, "top_names_hourly_stream", tables_dir)
    jobs.run_top_names_hourly(spark, tables_dir, out, ck)
    return jobs.top_names_hourly_result(spark, out)


def log_requests_stream(spark, tables_dir):
    out, ck = _dirs(spark, "log_requests_stream", tables_dir)
    path = _seeded_log(spark, tables_dir, out)
    jobs.run_log_requests(spark, tables_dir, path, ck)
    return log_sink.read_log(spark, path)


def route_replies_stream(spark, tables_dir):
    out, ck = _dirs(spark, "route_replies_stream", tables_dir)
    jobs.run_route_replies(spark, tables_dir, broker.client_registry(spark, tables_dir), out, ck)
    return jobs.route_replies_result(spark, out)


def broker_relay_stream(spark, tables_dir):
    out, ck = _dirs(spark, "broker_relay_stream", tables_dir)
    path = _seeded_log(spark, tables_dir, out)
    jobs.run_broker_relay(spark, tables_dir, broker.client_registry(spark, tables_dir), path, out, ck)
    return jobs.broker_relay_result(spark, out)


def lookup_stream(spark, tables_dir):
    lookup.ensure_model(spark, tables_dir)
    out, ck = _dirs(spark, "lookup_stream", tables_dir)
    path = _seeded_log(spark, tables_dir, out)
    jobs.run_lookup(spark, tables_dir, lookup.model_location(spark, tables_dir), path, out, ck)
    return jobs.lookup_result(spark, out)


def gradient_stream(spark, tables_dir):
    out, ck = _dirs(spark, "gradient_stream", tables_dir)
    jobs.run_gradient(spark, tables_dir, out, ck)
    return jobs.gradient_result(spark, out)


def fit_linear_stream(spark, tables_dir):
    out, ck = _dirs(spark, "fit_linear_stream", tables_dir)
    jobs.run_fit_linear(spark, tables_dir, out, ck)
    return jobs.fit_linear_result(spark, out)


def late_request_watermark_stream(spark, tables_dir):
    out, ck = _dirs(spark, "late_request_watermark_stream", tables_dir)
    jobs.run_late_requests(spark, tables_dir, out, ck)
    return jobs.late_requests_result(spark, out)


def lookup_stream_latency(spark, tables_dir):
    out, ck = _dirs(spark, "lookup_stream_latency", tables_dir)
    jobs.run_lookup_latency(spark, tables_dir, out, ck)
    return jobs.lookup_latency_result(spark, out)
