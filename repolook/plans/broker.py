"""Plans over the broker's line log, its connection slots and the request log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.operators import capacity, log_repair
from repolook.operators import messages as msg
from repolook.operators import traffic
from repolook.sources import request_log as log_sink
from repolook.sources.tables import read_table
from repolook.sources.versions import save_version
from repolook.session import work_path


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.dedupe_lines(read_table(spark, tables_dir, "broker_lines"))


def all_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines, replayed copies included."""
    return msg.parse_lines(read_table(spark, tables_dir, "broker_lines"))


def parsed_lines(spark: SparkSession, tables_dir: str, columns: str, *statuses: str) -> DataFrame:
    """Accepted lines of the given statuses (default: all lines), one per msg_id, with `columns` besides.

    Copies of a line are identical, so lines are filtered and cut to the wanted
    columns first, and equal rows are then dropped by hashing.
    """
    if statuses:
        parsed = msg.accepted_lines(read_table(spark, tables_dir, "broker_lines"), *statuses)
    else:
        parsed = all_parsed_lines(spark, tables_dir)
    return parsed.select("msg_id", "status", *columns.split()).distinct()


def client_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.number_clients(read_table(spark, tables_dir, "broker_slots"))


def dedupe_broker_lines(spark, tables_dir):
    return distinct_lines(spark, tables_dir).select(*msg.LINE_COLUMNS)


def classify_broker_lines(spark, tables_dir):
    return msg.classify_lines(all_parsed_lines(spark, tables_dir)).distinct()


def extract_requests(spark, tables_dir):
    return msg.extract_requests(all_parsed_lines(spark, tables_dir)).distinct()


def extract_replies(spark, tables_dir):
    return msg.extract_replies(all_parsed_lines(spark, tables_dir)).distinct()


def quarantine_bad_lines(spark, tables_dir):
    return msg.quarantine(all_parsed_lines(spark, tables_dir)).distinct()


def number_clients(spark, tables_dir):
    return client_registry(spark, tables_dir)


def route_replies(spark, tables_dir):
    return msg.route_replies(msg.accepted_replies(parsed_lines(spark, tables_dir, "broker_id slot recv_at client_no body", "reply")),
                             client_registry(spark, tables_dir))


def reply_delivery_daily(spark, tables_dir):
    """Share of accepted replies each broker could deliver, per day."""
    replies = msg.accepted_replies(parsed_lines(spark, tables_dir, "broker_id recv_at client_no", "reply"))
    return msg.delivery_by_day(replies, client_registry(spark, tables_dir))


def render_request_lines(spark, tables_dir):
    req = msg.accepted_requests(parsed_lines(spark, tables_dir, "client_id text", "request"))
    return req.select("msg_id", msg.render_request_line(F.col("client_id"), F.col("text")).alias("line"))


def first_request_per_batch(spark, tables_dir):
    return msg.first_request_per_batch(
        msg.accepted_requests(parsed_lines(spark, tables_dir, "broker_id recv_at client_id text", "request")))


def parse_reply_bodies(spark, tables_dir):
    return msg.parse_reply_bodies(msg.accepted_replies(parsed_lines(spark, tables_dir, "body", "reply")))


def messages_per_batch(spark, tables_dir):
    return traffic.messages_per_batch(parsed_lines(spark, tables_dir, "broker_id recv_at"))


def request_volume_by_client_day(spark, tables_dir):
    return traffic.request_volume_by_client_day(
        parsed_lines(spark, tables_dir, "broker_id recv_at client_id text", "request"))


def top_requested_names_daily(spark, tables_dir):
    return traffic.top_requested_names_daily(parsed_lines(spark, tables_dir, "recv_at text", "request"))


def reply_latency(spark, tables_dir):
    return traffic.reply_latency(
        parsed_lines(spark, tables_dir, "broker_id recv_at client_id client_no", "request", "reply"))


def unanswered_requests(spark, tables_dir):
    return traffic.unanswered_requests(
        parsed_lines(spark, tables_dir, "broker_id recv_at client_id client_no", "request", "reply"))


def client_sessions(spark, tables_dir):
    return traffic.client_sessions(parsed_lines(spark, tables_dir, "broker_id recv_at client_id", "request"))


def broker_load_by_slot(spark, tables_dir):
    return traffic.broker_load_by_slot(parsed_lines(spark, tables_dir, "broker_id slot recv_at"))


def late_request_report(spark, tables_dir):
    return traffic.late_request_report(parsed_lines(spark, tables_dir, "broker_id sent_at recv_at", "request"))


def reconcile_request_log(spark, tables_dir):
    return traffic.reconcile_request_log(read_table(spark, tables_dir, "request_log"),
                                         read_table(spark, tables_dir, "broker_lines"),
                                         parsed_lines(spark, tables_dir, "recv_at", "request"))


def client_activity_rank(spark, tables_dir):
    return traffic.client_activity_rank(parsed_lines(spark, tables_dir, "broker_id recv_at client_id", "request"))


def approx_distinct_clients_daily(spark, tables_dir):
    return traffic.approx_distinct_clients_daily(
        parsed_lines(spark, tables_dir, "broker_id recv_at client_id", "request"))


def approx_top_requests(spark, tables_dir):
    return traffic.heavy_request_names(parsed_lines(spark, tables_dir, "text", "request"))


def approx_latency_quantiles(spark, tables_dir):
    return traffic.approx_latency_quantiles(reply_latency(spark, tables_dir))


def log_requests(spark, tables_dir, log_path: str | None = None):
    """Merge the accepted requests into a request log, each msg_id once.

    Without `log_path`, a working copy of the table's request log is kept in
    the session's shared folder, so a second run adds nothing.
    """
    if log_path is None:
        log_path = work_path(spark, "request_log", log_sink.folder_key(tables_dir))
        log_sink.seed_log(spark, read_table(spark, tables_dir, "request_log"), log_path)
    requests = msg.accepted_requests(parsed_lines(spark, tables_dir, "client_id text", "request"))
    log_sink.append_new_requests(spark, requests, log_path)
    return log_sink.read_log(spark, log_path)


def broker_capacity_report(spark, tables_dir):
    return capacity.broker_capacity(read_table(spark, tables_dir, "broker_slots"))


def lookup_outage_report(spark, tables_dir):
    return traffic.lookup_outages(parsed_lines(spark, tables_dir, "recv_at", "request"), read_table(spark, tables_dir, "reply_log"))


def repair_request_log(spark, tables_dir, repaired_path: str | None = None):
    """Trace every log entry to its request, and write the log without repeats to a folder of its own."""
    requests = parsed_lines(spark, tables_dir, "client_id recv_at text", "request")
    path = repaired_path or work_path(spark, "repaired_logs", uuid.uuid4().hex)
    found = spark.read.parquet(save_version(log_repair.repair_log(read_table(spark, tables_dir, "request_log"), requests), f"{path}.traced"))
    log_sink.seed_log(spark, found.where("status != 'repeat'"), path)
    return found
