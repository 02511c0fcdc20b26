"""Every query with reference SQL returns exactly the SQL's rows (floats within 1e-9 relative)."""

import os

import pytest

from repolook.plans import (broker, broker_sql, catalog, catalog_sql, samples,
                            samples_sql, streams)
from tests.compare import duck, mismatches, rows, spark_pdf

CASES = [(n, getattr(broker, n), getattr(broker_sql, n.upper())) for n in (
    "dedupe_broker_lines", "classify_broker_lines", "extract_requests", "extract_replies", "quarantine_bad_lines",
    "number_clients", "route_replies", "reply_delivery_daily", "render_request_lines", "first_request_per_batch", "parse_reply_bodies",
    "messages_per_batch", "request_volume_by_client_day", "top_requested_names_daily", "broker_load_by_slot",
    "late_request_report", "client_activity_rank", "client_sessions", "reply_latency", "unanswered_requests",
    "reconcile_request_log", "approx_top_requests", "broker_capacity_report", "lookup_outage_report",
    "repair_request_log")]
CASES += [(n, getattr(streams, n), getattr(broker_sql, n.upper())) for n in (
    "dedupe_stream", "client_sessions_stream", "route_replies_stream", "request_rate_stream",
    "top_names_hourly_stream", "broker_relay_stream", "lookup_stream_latency")]
CASES += [(n, getattr(catalog, n), getattr(catalog_sql, n.upper())) for n in (
    "clean_catalog", "clean_catalog_first_n", "build_catalog", "export_catalog_csv", "read_catalog_text",
    "build_catalog_from_text", "catalog_quality_report", "catalog_key_collisions", "catalog_duplicate_records",
    "encode_catalog_codes", "encode_catalog_bits", "refresh_catalog")]
CASES += [(n, getattr(samples, n), getattr(samples_sql, n.upper())) for n in (
    "parse_samples", "batch_gradient", "batch_gradient_by_model", "best_model_per_day", "linear_residuals",
    "residual_outliers", "feature_sums", "sample_feature_stats", "sample_batch_counts", "producer_reject_rates")]
CASES += [("gradient_stream", streams.gradient_stream, samples_sql.GRADIENT_STREAM)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, plan, sql):
    tables = os.path.join(data_dir, folder)
    result = plan(spark, tables)
    expected = duck(tables, sql)
    cols = list(result.columns)
    got = rows(spark_pdf(result), cols)
    want = rows(expected, cols)
    assert not mismatches(got, want), mismatches(got, want)[:3]
