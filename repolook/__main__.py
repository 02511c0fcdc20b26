"""Command-line entry points of the service's jobs.

    python -m repolook clean-catalog --tables DIR --out DIR [--first-n 1000]
    python -m repolook build-catalog --tables DIR --out DIR
    python -m repolook refresh-catalog --tables DIR --out DIR
    python -m repolook text-monitor --text DIR --out DIR --checkpoint DIR
    python -m repolook lookup-latency-stream --tables DIR --out DIR --checkpoint DIR [--replies DIR]
    python -m repolook train-lookup --tables DIR --model DIR [--hidden 128 --iterations 100 --seed 7]
    python -m repolook release-lookup --tables DIR --out DIR [--hidden 128 --iterations 100 --seed 7]
    python -m repolook number-clients --tables DIR --out DIR
    python -m repolook dedupe-lines --tables DIR --out DIR
    python -m repolook log-requests --tables DIR --log DIR
    python -m repolook <stream job> --tables DIR --out DIR --checkpoint DIR [--model DIR] [--log DIR]
    python -m repolook query NAME --tables DIR --out DIR

Stream jobs: lookup-stream, broker-relay-stream, gradient-stream, fit-linear-stream,
dedupe-stream, log-requests-stream, route-replies-stream, request-rate-stream,
client-sessions-stream, top-names-hourly-stream, late-requests-stream.
Every job can be stopped and rerun; streams resume from their checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from repolook.operators import catalog as cat
from repolook.operators import messages as msg
from repolook.operators import releases
from repolook.plans import broker, catalog as catalog_plans, lookup, samples
from repolook.session import build_session
from repolook.sources import files
from repolook.sources import request_log as log_sink
from repolook.sources.tables import read_table
from repolook.streaming import jobs

BATCH_QUERIES = {
    **{n: getattr(broker, n) for n in (
        "dedupe_broker_lines", "classify_broker_lines", "extract_requests", "extract_replies",
        "quarantine_bad_lines", "number_clients", "route_replies", "reply_delivery_daily", "render_request_lines",
        "first_request_per_batch", "parse_reply_bodies", "messages_per_batch", "request_volume_by_client_day",
        "top_requested_names_daily", "reply_latency", "unanswered_requests", "client_sessions",
        "broker_load_by_slot", "late_request_report", "reconcile_request_log", "client_activity_rank",
        "approx_distinct_clients_daily", "approx_top_requests", "approx_latency_quantiles")},
    **{n: getattr(catalog_plans, n) for n in (
        "clean_catalog", "clean_catalog_first_n", "build_catalog", "export_catalog_csv", "read_catalog_text",
        "build_catalog_from_text", "catalog_quality_report", "catalog_key_collisions",
        "catalog_duplicate_records", "encode_catalog_codes", "encode_catalog_bits")},
    **{n: getattr(samples, n) for n in (
        "parse_samples", "batch_gradient", "batch_gradient_by_model", "best_model_per_day",
        "gradient_report_lines", "linear_residuals", "residual_outliers", "feature_sums", "sample_feature_stats",
        "fit_linear_least_squares", "fit_linear_batch_gd", "sample_batch_counts", "producer_reject_rates",
        "generate_linear_samples", "sampled_batch_gradient", "approx_label_quantiles",
        "unevaluable_models")},
    **{n: getattr(lookup, n) for n in (
        "train_lookup_classifier", "catalog_self_recall", "lookup_requests", "lookup_exact_match",
        "render_reply_lines", "nearest_catalog_name", "score_fixed_network", "network_gradient_step",
        "train_sigmoid_network", "lookup_accuracy_report")},
}


def _seed_log(spark, tables, log):
    log_sink.seed_log(spark, read_table(spark, tables, "request_log"), log)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="repolook", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("name", nargs="?")
    p.add_argument("--tables", help="folder of <table>.parquet inputs")
    p.add_argument("--csv", help="clean-catalog: read the listing from this CSV file or folder instead")
    p.add_argument("--single-line", action="store_true", help="the CSV has no line breaks inside cells, so large files can be split")
    p.add_argument("--interval", help="streams: keep running with one batch per interval, such as '2 seconds'")
    p.add_argument("--max-files", type=int, help="streams: most input files per batch")
    p.add_argument("--text", help="text-monitor: folder of text files of sample lines, with the hour in each path")
    p.add_argument("--replies", help="lookup-latency-stream: reply log to watch, such as OUT/reply_log of a lookup-stream")
    p.add_argument("--out", help="output folder; refresh-catalog, release-lookup: folder of the versions")
    p.add_argument("--checkpoint", help="stream checkpoint folder")
    p.add_argument("--model", help="model folder (lookup catalog and classifier)")
    p.add_argument("--log", help="request log table folder")
    p.add_argument("--first-n", type=int)
    p.add_argument("--hidden", type=int, default=128)
    p.add_argument("--iterations", type=int, default=100)
    p.add_argument("--seed", type=int, default=7)
    p.add_argument("--max-classes", type=int, default=cat.LOOKUP_CLASSES)
    p.add_argument("--master")
    a = p.parse_args(argv)
    if not (a.tables or a.csv and a.job == "clean-catalog" or a.text and a.job == "text-monitor"):
        p.error("--tables is required")
    if a.job == "text-monitor" and not a.interval:
        a.interval = "2 seconds"
    spark = build_session(f"repolook-{a.job}", a.master)
    for setting, value in (("interval", a.interval), ("maxFilesPerBatch", a.max_files)):
        if value:
            spark.conf.set(f"spark.repolook.stream.{setting}", str(value))
    t = a.tables

    if a.job == "clean-catalog":
        listing = files.read_listing_csv(spark, a.csv, not a.single_line) if a.csv else read_table(spark, t, "repo_listing")
        clean = cat.clean_catalog_first_n(listing, a.first_n) if a.first_n else cat.clean_catalog(listing)
        files.write_csv(clean, a.out, order_by="row_id", columns=cat.CATALOG_FIELDS)
    elif a.job == "build-catalog":
        files.write_table(catalog_plans.catalog_rows(spark, t), a.out)
    elif a.job == "refresh-catalog":
        catalog_plans.refreshed(spark, t, a.out)
    elif a.job == "train-lookup":
        lookup.train_and_save(spark, read_table(spark, t, "repo_listing"), a.model, a.hidden, a.iterations,
                              a.seed, a.max_classes)
    elif a.job == "release-lookup":
        lookup.released(spark, t, a.out, hidden=a.hidden, max_iter=a.iterations, seed=a.seed)
        print(f"in service: {releases.in_service(spark, a.out)}")
    elif a.job == "number-clients":
        files.write_table(broker.client_registry(spark, t), a.out)
    elif a.job == "dedupe-lines":
        files.write_table(broker.dedupe_broker_lines(spark, t), a.out)
    elif a.job == "log-requests":
        _seed_log(spark, t, a.log)
        log_sink.append_new_requests(spark, msg.accepted_requests(
            broker.parsed_lines(spark, t, "client_id text", "request")), a.log)
    elif a.job == "query":
        files.write_table(BATCH_QUERIES[a.name](spark, t), a.out)
    elif a.job == "lookup-stream":
        _seed_log(spark, t, a.log)
        jobs.run_lookup(spark, t, a.model, a.log, a.out, a.checkpoint)
    elif a.job == "broker-relay-stream":
        _seed_log(spark, t, a.log)
        jobs.run_broker_relay(spark, t, broker.client_registry(spark, t), a.log, a.out, a.checkpoint)
    elif a.job == "gradient-stream":
        jobs.run_gradient(spark, t, a.out, a.checkpoint)
    elif a.job == "lookup-latency-stream":
        jobs.run_lookup_latency(spark, t, a.out, a.checkpoint, a.replies)
    elif a.job == "text-monitor":
        jobs.run_text_monitor(spark, a.text, a.out, a.checkpoint)
    elif a.job == "fit-linear-stream":
        jobs.run_fit_linear(spark, t, a.out, a.checkpoint)
    elif a.job == "dedupe-stream":
        jobs.run_dedupe(spark, t, a.out, a.checkpoint)
    elif a.job == "log-requests-stream":
        _seed_log(spark, t, a.log)
        jobs.run_log_requests(spark, t, a.log, a.checkpoint)
    elif a.job == "route-replies-stream":
        jobs.run_route_replies(spark, t, broker.client_registry(spark, t), a.out, a.checkpoint)
    elif a.job == "request-rate-stream":
        jobs.run_request_rate(spark, t, a.out, a.checkpoint)
    elif a.job == "client-sessions-stream":
        jobs.run_client_sessions(spark, t, a.out, a.checkpoint)
    elif a.job == "top-names-hourly-stream":
        jobs.run_top_names_hourly(spark, t, a.out, a.checkpoint)
    elif a.job == "late-requests-stream":
        jobs.run_late_requests(spark, t, a.out, a.checkpoint)
    else:
        p.error(f"unknown job {a.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
