"""The service's streaming jobs.

Each `run_*` function drains a table folder as a stream into an output folder
with a checkpoint, and can be stopped and rerun at any time: the checkpoint
says which input is done, and batch-partitioned outputs make replays harmless.
Each `*_result` function reads an output folder back as the job's result,
merging partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolook.functions.text import request_name
from repolook.functions.timecols import MICROS_PER_SECOND, batch_start, floor_time, utc_day
from repolook.operators import classifier as clf
from repolook.operators import messages as msg
from repolook.operators import online, regression as reg, timeline, traffic
from repolook.sources import request_log as log_sink
from repolook.sources.tables import BROKER_LINES, REPLY_LOG, read_stream, read_text_stream
from repolook.session import path_exists
from repolook.streaming.batches import BatchTable, Ledger, fresh_rows, run_stream, seen_table


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "timestamp": T.TimestampType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
          "date": T.DateType(), "array<double>": T.ArrayType(T.DoubleType())}


def _schema(ddl: str) -> T.StructType:
    """A StructType from 'name type, ...' with simple types; needs no running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


LINES_SCHEMA = BROKER_LINES
QUARANTINE_SCHEMA = _schema("msg_id bigint, broker_id bigint, recv_at timestamp, value string, reason string")


def _fresh_lines(spark, out_dir, batch, batch_id, key="msg_id", time_col="recv_at"):
    seen = seen_table(spark, f"{out_dir}/_seen", key)
    rows = fresh_rows(batch, batch_id, seen, key, time_col).persist()
    seen.write(rows.select(key, "seen_hour"), batch_id)
    return rows


def _lines_stream(spark, tables_dir, max_files=None):
    return read_stream(spark, tables_dir, "broker_lines", max_files)


# ------------------------------------------------------------------ dedupe

def run_dedupe(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, max_files=None) -> None:
    """Append each broker line once: replays within or across micro-batches are dropped."""
    table = BatchTable(spark, f"{out_dir}/lines", LINES_SCHEMA)

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        table.write(rows, batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "dedupe_stream")


def dedupe_result(spark, out_dir) -> DataFrame:
    return BatchTable(spark, f"{out_dir}/lines", LINES_SCHEMA).read().drop("batch_id")


# ------------------------------------------------------------------ request rate

RATE_PARTIAL = _schema("broker_id bigint, window_start timestamp, window_end timestamp, n bigint")


def run_request_rate(spark, tables_dir, out_dir, checkpoint, window_s=60, slide_s=10, max_files=None):
    partials = BatchTable(spark, f"{out_dir}/partials", RATE_PARTIAL)

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        req = msg.accepted_requests(msg.accepted_lines(rows, "request"))
        win = F.window("recv_at", f"{window_s} seconds", f"{slide_s} seconds")
        counts = (req.groupBy("broker_id", win.alias("w")).agg(F.count(F.lit(1)).alias("n"))
                  .select("broker_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "n"))
        partials.write(counts, batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "request_rate_stream")


def request_rate_result(spark, out_dir):
    p = BatchTable(spark, f"{out_dir}/partials", RATE_PARTIAL).read()
    return (p.groupBy("broker_id", "window_start", "window_end")
            .agg(F.sum("n").cast("long").alias("n_requests")))


# ------------------------------------------------------------------ sessions

SESSION_PIECES = _schema("broker_id bigint, client_id string, session_start timestamp, "
                         "session_end timestamp, n bigint")


def run_client_sessions(spark, tables_dir, out_dir, checkpoint, gap_s=traffic.SESSION_GAP_S, max_files=None):
    pieces = BatchTable(spark, f"{out_dir}/pieces", SESSION_PIECES)
    keys = ["broker_id", "client_id"]

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        req = msg.accepted_requests(msg.accepted_lines(rows, "request")).select(*keys, F.col("recv_at").alias("t"))
        pieces.write(timeline.local_sessions(req, keys, gap_s), batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "client_sessions_stream")


def client_sessions_result(spark, out_dir, gap_s=traffic.SESSION_GAP_S):
    p = BatchTable(spark, f"{out_dir}/pieces", SESSION_PIECES).read()
    return (timeline.merge_sessions(p, ["broker_id", "client_id"], gap_s)
            .withColumnRenamed("n", "n_requests"))


# ------------------------------------------------------------------ hourly top names

NAME_PARTIAL = _schema("hour_start timestamp, name string, n bigint")


def run_top_names_hourly(spark, tables_dir, out_dir, checkpoint, max_files=None):
    partials = BatchTable(spark, f"{out_dir}/partials", NAME_PARTIAL)

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        req = msg.accepted_requests(msg.accepted_lines(rows, "request"))
        counts = (req.groupBy(floor_time(F.col("recv_at"), 3600).alias("hour_start"),
                              request_name(F.col("text")).alias("name"))
                  .agg(F.count(F.lit(1)).alias("n")))
        partials.write(counts, batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "top_names_hourly_stream")


def top_names_hourly_result(spark, out_dir, k=5):
    p = BatchTable(spark, f"{out_dir}/partials", NAME_PARTIAL).read()
    counts = p.groupBy("hour_start", "name").agg(F.sum("n").cast("long").alias("n_requests"))
    return traffic.ranked_names(counts, "hour_start", k)


# ------------------------------------------------------------------ request log

def run_log_requests(spark, tables_dir, log_path, checkpoint, jdbc=None, max_files=None):
    """Log each accepted request of the stream once; the log's msg_ids make replays harmless."""
    seen_dir = f"{log_path}.stream"

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, seen_dir, batch, batch_id)
        req = msg.accepted_requests(msg.accepted_lines(rows, "request"))
        log_sink.append_new_requests(spark, req, log_path, jdbc)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "log_requests_stream")


# ------------------------------------------------------------------ routing

ROUTED_SCHEMA = _schema("msg_id bigint, broker_id bigint, client_no int, slot int, conn_id bigint, "
                        "deliverable boolean, body string")


def run_route_replies(spark, tables_dir, registry: DataFrame, out_dir, checkpoint, max_files=None):
    routed = BatchTable(spark, f"{out_dir}/routed", ROUTED_SCHEMA)
    reg_table = registry.persist()

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        replies = msg.accepted_replies(msg.accepted_lines(rows, "reply"))
        routed.write(msg.route_replies(replies, reg_table), batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "route_replies_stream")


def route_replies_result(spark, out_dir):
    return BatchTable(spark, f"{out_dir}/routed", ROUTED_SCHEMA).read().drop("batch_id")


# ------------------------------------------------------------------ broker relay

RELAY_SCHEMA = _schema("msg_id bigint, broker_id bigint, kind string, action string, "
                       "target_slot int, forwarded string")


def run_broker_relay(spark, tables_dir, registry: DataFrame, log_path, out_dir, checkpoint, jdbc=None, max_files=None):
    """Forward requests to slot 1, deliver replies to client slots, log requests, quarantine the rest."""
    actions = BatchTable(spark, f"{out_dir}/actions", RELAY_SCHEMA)
    quarantine = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
    reg_table = registry.select("broker_id", "client_no", "slot").persist()

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        parsed = msg.parse_lines(rows).persist()
        log_sink.append_new_requests(spark, msg.accepted_requests(parsed), log_path, jdbc)
        quarantine.write(msg.quarantine(parsed), batch_id)
        routed = parsed.join(reg_table.withColumnRenamed("slot", "client_slot"),
                             ["broker_id", "client_no"], "left")
        status = F.col("status")
        action = (F.when(status == "request", "forward")
                  .when((status == "reply") & F.col("client_slot").isNotNull(), "deliver")
                  .when(status == "reply", "undeliverable")
                  .when(status == "control", "control")
                  .otherwise("quarantine"))
        target = (F.when(status == "request", F.lit(1))
                  .when(status == "reply", F.col("client_slot")).cast("int"))
        forwarded = (F.when(status == "request", F.concat(F.col("client_id"), F.lit("--"), F.col("text")))
                     .when(status == "reply", F.col("body")))
        actions.write(routed.select("msg_id", "broker_id", "kind", action.alias("action"),
                                    target.alias("target_slot"), forwarded.alias("forwarded")), batch_id)
        parsed.unpersist()
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "broker_relay_stream")


def broker_relay_result(spark, out_dir):
    return BatchTable(spark, f"{out_dir}/actions", RELAY_SCHEMA).read().drop("batch_id")


# ------------------------------------------------------------------ lookup service

REPLY_SCHEMA = _schema("msg_id bigint, client_id string, class_id int, score double, reply_line string")


def run_lookup(spark, tables_dir, model_dir, log_path, out_dir, checkpoint, jdbc=None, max_files=None):
    """Answer every accepted request with the saved model's prediction, log it, publish the reply.

    `reply_log` below `out_dir` records when each request's reply was published.
    """
    model = clf.load_model(f"{model_dir}/model")
    catalog = spark.read.parquet(f"{model_dir}/catalog").persist()
    replies = BatchTable(spark, f"{out_dir}/replies", REPLY_SCHEMA)
    reply_log = BatchTable(spark, f"{out_dir}/reply_log", REPLY_LOG)
    quarantine = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        parsed = msg.parse_lines(rows).persist()
        req = msg.accepted_requests(parsed)
        log_sink.append_new_requests(spark, req, log_path, jdbc)
        quarantine.write(msg.quarantine(parsed), batch_id)
        answered = clf.lookup(model, req.select("msg_id", "client_id", "text"), catalog)
        line = msg.render_reply_line(F.col("client_id"), F.col("name"), F.col("description"), F.col("url"))
        replies.write(answered.select("msg_id", "client_id", "class_id", "score", line.alias("reply_line")),
                      batch_id)
        # A request is answered once, so its id also numbers the reply.
        published = replies.read().where(F.col("batch_id") == batch_id)
        reply_log.write(published.select(F.col("msg_id").alias("reply_id"), "msg_id", F.current_timestamp().alias("published_at")), batch_id)
        parsed.unpersist()
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "lookup_stream")


def lookup_result(spark, out_dir):
    return BatchTable(spark, f"{out_dir}/replies", REPLY_SCHEMA).read().drop("batch_id")


# ------------------------------------------------------------------ latency of the lookup service

ANSWERED_SCHEMA = _schema("msg_id bigint, broker_id bigint, recv_at timestamp, published_at timestamp, part bigint")
LATENCY_PARTIAL = _schema("broker_id bigint, batch_start timestamp, n bigint, answered bigint, total_us bigint, longest_us bigint, part bigint")
IDS_PER_PART = 1 << 20


def run_lookup_latency(spark, tables_dir, out_dir, checkpoint, reply_log=None, seconds=2, max_files=None):
    """Watch requests and replies as they arrive, in any order, and keep counts and latencies per broker and batch.

    Both streams are kept by ranges of message ids.  A micro-batch works out anew only the ranges it touches, from all
    that is known of them, so a reply may come before its request or long after it, and a repeated micro-batch
    changes nothing.  `reply_log` names the log to watch; by default it is the table beside the broker lines.
    """
    seen = BatchTable(spark, f"{out_dir}/seen", ANSWERED_SCHEMA, ("part",))
    requests = msg.accepted_lines(_lines_stream(spark, tables_dir, max_files), "request").select("msg_id", "broker_id", "recv_at")
    replies = (read_stream(spark, tables_dir, "reply_log", max_files, reply_log).where("published_at IS NOT NULL")
               .select("msg_id", "published_at"))

    def per_message(rows):
        return rows.groupBy("part", "msg_id").agg(F.min("broker_id").alias("broker_id"), F.min("recv_at").alias("recv_at"),
                                                  F.min("published_at").alias("published_at"))

    def handle(batch, batch_id):
        seen.write(per_message(batch.withColumn("part", F.floor(F.col("msg_id") / IDS_PER_PART))), batch_id)
        known = seen.read().where(F.col("batch_id") <= batch_id)
        parts = [r.part for r in known.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]
        latency = F.unix_micros("published_at") - F.unix_micros("recv_at")
        partials = (per_message(known.where(F.col("part").isin(parts))).where("recv_at IS NOT NULL")
                    .groupBy("part", "broker_id", batch_start(F.col("recv_at"), seconds).alias("batch_start"))
                    .agg(F.count(F.lit(1)).alias("n"), F.count("published_at").alias("answered"), F.sum(latency).alias("total_us"),
                         F.max(latency).alias("longest_us")))
        (partials.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(f"{out_dir}/partials"))

    run_stream(requests.unionByName(replies, allowMissingColumns=True), handle, checkpoint, "lookup_stream_latency")


def lookup_latency_result(spark, out_dir):
    """Per broker and batch of requests: how many there were, how many were answered, and the mean and longest latency."""
    partials = spark.read.schema(LATENCY_PARTIAL).parquet(f"{out_dir}/partials")
    return (partials.groupBy("broker_id", "batch_start")
            .agg(F.sum("n").alias("n_requests"), F.sum("answered").alias("n_answered"),
                 (F.sum("total_us") / F.nullif(F.sum("answered"), F.lit(0)) / 1000).alias("mean_latency_ms"), (F.max("longest_us") / 1000).alias("max_latency_ms")))


# ------------------------------------------------------------------ gradient monitor

GRADIENT_PARTIAL = _schema("batch_start timestamp, n bigint, se0 double, se1 double, se2 double, "
                           "se3 double, se double, see double")
SAMPLE_QUARANTINE = _schema("line_id bigint, producer_id bigint, recv_at timestamp, value string, "
                            "reason string")


def _fresh_samples(spark, out_dir, batch, batch_id):
    return _fresh_lines(spark, out_dir, batch, batch_id, key="line_id")


def _parse_and_quarantine(rows, quarantine, batch_id):
    parsed = reg.parse_samples(rows, keep=("line_id", "producer_id", "recv_at", "value")).persist()
    quarantine.write(parsed.filter(F.col("error").isNotNull()).withColumnRenamed("error", "reason"), batch_id)
    return parsed


LATENESS_S = 600
CLOCK_SCHEMA = _schema("seen_to timestamp")


def run_gradient(spark, tables_dir, out_dir, checkpoint, weights=reg.ZERO_WEIGHTS, bias=0.0, seconds=2, max_files=None,
                 lateness_s=LATENESS_S, close=True):
    """Per 2-second window of samples, partial sums of the gradient at fixed weights, and one published report.

    A window's report is published once samples `lateness_s` younger than its end have arrived; a sample
    that comes later than that still counts in `gradient_result`.  When the stream ends, `close` publishes the open windows.
    """
    partials = BatchTable(spark, f"{out_dir}/partials", GRADIENT_PARTIAL)
    quarantine = BatchTable(spark, f"{out_dir}/quarantine", SAMPLE_QUARANTINE)
    clock = BatchTable(spark, f"{out_dir}/clock", CLOCK_SCHEMA)
    ledger = Ledger(spark, f"{out_dir}/reports")

    def handle(batch, batch_id):
        rows = _fresh_samples(spark, out_dir, batch, batch_id)
        parsed = _parse_and_quarantine(rows, quarantine, batch_id)
        e = reg.error_term(weights, bias)
        xs = reg.feature_cols(len(weights))
        start = batch_start(F.col("recv_at"), seconds)
        sums = (reg.accepted(parsed).groupBy(start.alias("batch_start"))
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(e * x).alias(f"se{j}") for j, x in enumerate(xs)],
                     F.sum(e).alias("se"), F.sum(e * e).alias("see")))
        partials.write(sums, batch_id)
        first, last = parsed.agg(F.unix_micros(F.min(start)), F.unix_micros(F.max("recv_at"))).first()
        parsed.unpersist()
        rows.unpersist()
        if last is None:
            return
        before = clock.read_before(batch_id).agg(F.unix_micros(F.max("seen_to"))).first()[0]
        last = last if before is None else max(last, before)
        clock.write(spark.range(1).select(F.timestamp_micros(F.lit(last)).alias("seen_to")), batch_id)
        # Windows that close now ended after the last time of closing, or got their first samples late.
        lateness, length = lateness_s * MICROS_PER_SECOND, seconds * MICROS_PER_SECOND
        since = F.timestamp_micros(F.lit(first if before is None else min(first, before - lateness - length)))
        until = F.timestamp_micros(F.lit(last - lateness - length))
        done = partials.read().where((F.col("batch_id") <= batch_id) & F.col("batch_start").between(since, until))
        ledger.publish(_report_lines(_merged_gradient(done)), batch_id, since)

    run_stream(read_stream(spark, tables_dir, "sample_lines", max_files), handle, checkpoint, "gradient_stream")
    if close:
        last = partials.read().agg(F.max("batch_id")).first()[0]
        if last is not None:
            # A number of its own below zero, which no later micro-batch overwrites.
            ledger.publish(gradient_report_rows(spark, out_dir), -1 - last)


def _merged_gradient(p):
    g = p.groupBy("batch_start").agg(F.sum("n").alias("n"), *[F.sum(f"se{j}").alias(f"se{j}") for j in range(4)],
                                     F.sum("se").alias("se"), F.sum("see").alias("see"))
    n = F.col("n")
    return g.select("batch_start", n.cast("long").alias("n"),
                    F.array(*[F.col(f"se{j}") / n for j in range(4)]).alias("grad_w"),
                    (F.col("se") / n).alias("grad_b"), (F.col("see") / n / 2).alias("loss"))


def _report_lines(g):
    return g.select("batch_start", reg.gradient_report_line(F.col("grad_b"), F.col("grad_w"), F.col("loss")).alias("line"))


def gradient_result(spark, out_dir):
    return _merged_gradient(BatchTable(spark, f"{out_dir}/partials", GRADIENT_PARTIAL).read())


def gradient_report_rows(spark, out_dir):
    """The report line of every window as it stands now."""
    return _report_lines(gradient_result(spark, out_dir))


def gradient_reports(spark, out_dir):
    """The report lines that were published."""
    return Ledger(spark, f"{out_dir}/reports").read()


# ------------------------------------------------------------------ gradient monitor on text lines

FILE_GRADIENT = _schema("batch_start timestamp, n bigint, grad_w array<double>, grad_b double, loss double")
REJECTED_LINES = _schema("batch_start timestamp, file string, value string, reason string")
# The hour a file holds, as it stands in the file's path: 2026-03-01T05.
HOUR_IN_PATH = r".*([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2})"


def run_text_monitor(spark, folder, out_dir, checkpoint, weights=reg.ZERO_WEIGHTS, bias=0.0, max_files=None):
    """Gradient, loss and report of each text file of sample lines, one file being one batch.

    Lines carry neither an id nor a time: equal lines each count, and a file's path names its hour.  A file
    arrives whole, so its report is published with the micro-batch that reads it.  Lines that are
    no sample, and all lines of a file without an hour, go to the table of rejected lines with the reason.
    """
    results = BatchTable(spark, f"{out_dir}/gradients", FILE_GRADIENT)
    rejected = BatchTable(spark, f"{out_dir}/rejected", REJECTED_LINES)
    ledger = Ledger(spark, f"{out_dir}/reports")
    hour = F.try_to_timestamp(F.concat(F.nullif(F.regexp_extract("file", HOUR_IN_PATH, 1), F.lit("")), F.lit(":00:00Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssX"))

    def handle(batch, batch_id):
        parsed = reg.parse_samples(batch.withColumn("batch_start", hour), keep=("batch_start", "file", "value")).persist()
        reason = F.when(F.col("batch_start").isNull(), "no_hour").otherwise(F.col("error"))
        rejected.write(parsed.withColumn("reason", reason).where("reason is not null"), batch_id)
        good = reg.accepted(parsed).where("batch_start is not null")
        results.write(good.groupBy("batch_start").agg(*reg.gradient_aggs(reg.error_term(weights, bias), len(weights))), batch_id)
        parsed.unpersist()
        ledger.publish(_report_lines(results.read().where(F.col("batch_id") == batch_id)), batch_id)

    run_stream(read_text_stream(spark, folder, max_files), handle, checkpoint, "live_gradient_monitor")


def text_monitor_result(spark, out_dir):
    return BatchTable(spark, f"{out_dir}/gradients", FILE_GRADIENT).read().drop("batch_id")


# ------------------------------------------------------------------ online learner

SUMS_PARTIAL = _schema("batch_start timestamp, day date, sums array<double>")
STATE_SCHEMA = _schema("last_batch_start timestamp, weights array<double>, bias double")


def run_fit_linear(spark, tables_dir, out_dir, checkpoint, rate=reg.DECLARED_RATE, seconds=2, max_files=None):
    """One gradient step per 2-second window, weights carried from window to window.

    Windows keep sums of products, by day, so a late sample reshapes its own window's step exactly.  A
    micro-batch works out only the steps of the days it touches; the weights follow from one matrix per day (see `online`).
    """
    partials = BatchTable(spark, f"{out_dir}/partials", SUMS_PARTIAL, ("day",))
    states = BatchTable(spark, f"{out_dir}/state", STATE_SCHEMA)
    quarantine = BatchTable(spark, f"{out_dir}/quarantine", SAMPLE_QUARANTINE)

    def handle(batch, batch_id):
        rows = _fresh_samples(spark, out_dir, batch, batch_id)
        parsed = _parse_and_quarantine(rows, quarantine, batch_id)
        start = batch_start(F.col("recv_at"), seconds)
        partials.write(reg.accepted(parsed).groupBy(start.alias("batch_start")).agg(F.array(*reg.gram_sums()).alias("sums"))
                       .withColumn("day", utc_day(F.col("batch_start"))), batch_id)
        parsed.unpersist()
        rows.unpersist()
        days = [r.day for r in partials.read().where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        n_sums = len(reg.gram_sums())
        known = partials.read().where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        merged = known.groupBy("day", "batch_start").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(n_sums)]).alias("sums"))
        _write_days(online.day_steps(merged, rate), f"{out_dir}/steps")
        steps = _linear_steps(spark, out_dir)
        _, end = online.day_starts(steps)
        weights = end[:-1] + online.TRUE
        last = steps.where("sums IS NULL").agg(F.max("batch_start").alias("last_batch_start"))
        states.write(last.select("last_batch_start", F.array(*map(F.lit, weights[:-1].tolist())).alias("weights"),
                                 F.lit(float(weights[-1])).alias("bias")), batch_id)

    run_stream(read_stream(spark, tables_dir, "sample_lines", max_files), handle, checkpoint, "fit_linear_stream")


def _write_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def _linear_steps(spark, out_dir):
    return spark.read.schema(online.STEPS_SCHEMA).parquet(f"{out_dir}/steps")


def fit_linear_result(spark, out_dir, rate=reg.DECLARED_RATE):
    """Per window: its samples, the loss before its step and the weights after it."""
    if not path_exists(spark, f"{out_dir}/steps"):
        return spark.createDataFrame([], online.TRAJECTORY_SCHEMA)
    return online.trajectory(_linear_steps(spark, out_dir), rate)


def latest_state(spark, out_dir):
    s = BatchTable(spark, f"{out_dir}/state", STATE_SCHEMA).read()
    return s.orderBy(F.desc("batch_id")).limit(1)


# ------------------------------------------------------------------ send-time watermark

STAMPED_SCHEMA = _schema("msg_id bigint, broker_id bigint, sent_at timestamp, recv_at timestamp")


def run_late_requests(spark, tables_dir, out_dir, checkpoint, max_files=None):
    """Keep the arrival and send time of every accepted request that has one."""
    stamped = BatchTable(spark, f"{out_dir}/stamped", STAMPED_SCHEMA)

    def handle(batch, batch_id):
        rows = _fresh_lines(spark, out_dir, batch, batch_id)
        stamped.write(msg.accepted_requests(msg.accepted_lines(rows, "request")).filter(F.col("sent_at").isNotNull()), batch_id)
        rows.unpersist()

    run_stream(_lines_stream(spark, tables_dir, max_files), handle, checkpoint, "late_request_watermark_stream")


def late_requests(spark, out_dir, delay_s=600):
    """The requests that came too late, each with the watermark it missed."""
    rows = BatchTable(spark, f"{out_dir}/stamped", STAMPED_SCHEMA).read()
    return (traffic.late_requests(rows, delay_s).filter("is_late")
            .select("msg_id", "broker_id", "sent_at", "recv_at", "watermark"))


def late_requests_result(spark, out_dir, delay_s=600):
    """Requests per minute of send time, on time and late; minutes at or before the last watermark are closed."""
    rows = BatchTable(spark, f"{out_dir}/stamped", STAMPED_SCHEMA).read()
    top = rows.agg(F.max(F.unix_micros("sent_at"))).first()[0]
    closed_to = F.lit(None if top is None else top - delay_s * MICROS_PER_SECOND).cast("long")
    return (traffic.late_requests(rows, delay_s)
            .groupBy(floor_time(F.col("sent_at"), 60).alias("minute_start"))
            .agg(F.count_if(~F.col("is_late")).alias("n_on_time"), F.count_if("is_late").alias("n_late"))
            .withColumn("closed", F.unix_micros("minute_start") + F.lit(60 * MICROS_PER_SECOND) <= closed_to))
