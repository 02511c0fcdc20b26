"""Traffic analytics over parsed broker lines: volumes, rankings, latency, sessions, lateness.

Inputs are `parse_lines` output over distinct lines (one row per msg_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.parse import strict_int
from repolook.functions.text import request_name
from repolook.functions.timecols import MICROS_PER_SECOND, batch_start, seconds_between, utc_day
from repolook.operators import timeline
from repolook.operators.messages import accepted_requests

SESSION_GAP_S = 30 * 60
REPLY_LOOKBACK_S = 60
ANSWER_HORIZON_S = 5
LATE_AFTER_S = 5 * 60


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def messages_per_batch(parsed: DataFrame, seconds: int = 2) -> DataFrame:
    status = F.col("status")
    return (parsed.groupBy("broker_id", batch_start(F.col("recv_at"), seconds).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 _count_if(status == "request").alias("n_requests"),
                 _count_if(status == "reply").alias("n_replies"),
                 _count_if(status == "control").alias("n_control"),
                 _count_if(status == "bad").alias("n_bad")))


def request_volume_by_client_day(parsed: DataFrame) -> DataFrame:
    req = accepted_requests(parsed)
    return (req.groupBy("broker_id", "client_id", utc_day(F.col("recv_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.countDistinct(F.lower("text")).alias("n_distinct_texts"),
                 F.min("recv_at").alias("first_recv_at"),
                 F.max("recv_at").alias("last_recv_at")))


def top_names(parsed: DataFrame, period, k: int, period_name: str) -> DataFrame:
    """The `k` most requested names per period; ties go to the smaller name."""
    counts = (accepted_requests(parsed)
              .groupBy(period.alias(period_name), request_name(F.col("text")).alias("name"))
              .agg(F.count(F.lit(1)).alias("n_requests")))
    return ranked_names(counts, period_name, k)


def ranked_names(counts: DataFrame, period_name: str, k: int) -> DataFrame:
    w = Window.partitionBy(period_name).orderBy(F.desc("n_requests"), F.asc("name"))
    return (counts.withColumn("rank_no", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_no") <= k)
            .select(period_name, "rank_no", "name", "n_requests"))


def top_requested_names_daily(parsed: DataFrame, k: int = 10) -> DataFrame:
    return top_names(parsed, utc_day(F.col("recv_at")), k, "day")


def broker_load_by_slot(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("broker_id", "slot")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 _count_if(F.col("status") == "request").alias("n_requests"),
                 _count_if(F.col("status") == "bad").alias("n_bad"),
                 F.min("recv_at").alias("first_recv_at"),
                 F.max("recv_at").alias("last_recv_at")))


def late_request_report(parsed: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    req = accepted_requests(parsed).filter(F.col("sent_at").isNotNull())
    delay_us = F.unix_micros("recv_at") - F.unix_micros("sent_at")
    return (req.groupBy("broker_id", utc_day(F.col("recv_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_stamped"),
                 _count_if(delay_us > F.lit(late_after_s * MICROS_PER_SECOND)).alias("n_late"),
                 F.max(seconds_between(F.col("recv_at"), F.col("sent_at"))).alias("max_delay_s")))


def client_activity_rank(parsed: DataFrame) -> DataFrame:
    counts = (accepted_requests(parsed)
              .groupBy("broker_id", utc_day(F.col("recv_at")).alias("day"), "client_id")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    # Ranks belong to the few distinct counts, so a broker with many clients is not sorted in one task.
    w = Window.partitionBy("broker_id", "day").orderBy(F.desc("n_requests"))
    places = (counts.select("broker_id", "day", "n_requests").distinct()
              .withColumn("rank_no", F.dense_rank().over(w).cast("int")))
    return (counts.join(places, ["broker_id", "day", "n_requests"])
            .select("broker_id", "day", "client_id", "n_requests", "rank_no"))


def late_requests(requests: DataFrame, delay_s: float) -> DataFrame:
    """Add `watermark` and `is_late` to requests with a send time, judged in the order of arrival.

    The watermark is the latest send time among requests that arrived before, minus
    `delay_s`; a request sent before it is late.  Running maxima are taken per minute of
    arrival and then over the minutes, so the result does not depend on how rows were
    delivered, and no task sorts more than a minute.
    """
    minute = F.floor(F.unix_micros("recv_at") / F.lit(60 * MICROS_PER_SECOND))
    rows = requests.withColumn("_minute", minute)
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    tops = (rows.groupBy("_minute").agg(F.max("sent_at").alias("_top"))
            .select("_minute", F.max("_top").over(before).alias("_earlier")))
    inside = Window.partitionBy("_minute").orderBy("recv_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("_earlier", F.max("sent_at").over(inside))
    mark = F.timestamp_micros(F.unix_micros(latest) - F.lit(int(delay_s * MICROS_PER_SECOND)))
    return (rows.join(tops, "_minute").withColumn("watermark", mark)
            .withColumn("is_late", F.coalesce(F.col("sent_at") < F.col("watermark"), F.lit(False)))
            .drop("_minute", "_earlier"))


def _numbered_traffic(parsed: DataFrame) -> DataFrame:
    """Accepted requests and replies in one frame, with the client number each refers to."""
    status = F.col("status")
    number = F.when(status == "request", strict_int(F.col("client_id"))).otherwise(F.col("client_no"))
    return (parsed.filter(status.isin("request", "reply"))
            .select("msg_id", "broker_id", "client_id", "recv_at", number.alias("client_no"),
                    (status == "reply").alias("is_reply")))


def reply_latency(parsed: DataFrame, lookback_s: float = REPLY_LOOKBACK_S) -> DataFrame:
    """Match each accepted reply to the latest request of its client at most `lookback_s` earlier.

    Requests without a client number cannot match, and every accepted reply has one,
    so both kinds share one keyed timeline.
    """
    df = (_numbered_traffic(parsed).filter(F.col("client_no").isNotNull())
          .select("broker_id", "client_no", F.col("msg_id").alias("id"), F.col("recv_at").alias("t"),
                  F.col("is_reply").alias("is_probe")))
    found = timeline.latest_before(df, ["broker_id", "client_no"], "is_probe", lookback_s)
    latency = F.floor((F.unix_micros("t") - F.unix_micros("event_t")) / F.lit(1000)).cast("long")
    return found.select(F.col("id").alias("msg_id"), "broker_id", "client_no",
                        F.col("event_id").alias("request_msg_id"), latency.alias("latency_ms"))


def unanswered_requests(parsed: DataFrame, horizon_s: float = ANSWER_HORIZON_S) -> DataFrame:
    """Accepted requests with no accepted reply to their client within `horizon_s` after them.

    Requests without a client number form keys of their own that hold no replies,
    so they are always listed.
    """
    df = (_numbered_traffic(parsed)
          .select("msg_id", "broker_id", "client_id", "client_no", F.col("recv_at").alias("t"),
                  (~F.col("is_reply")).alias("is_probe")))
    found = timeline.next_after(df, ["broker_id", "client_no"], "is_probe", horizon_s)
    return (found.filter(F.col("event_t").isNull())
            .select("msg_id", "broker_id", "client_id", F.col("t").alias("recv_at")))


def client_sessions(parsed: DataFrame, gap_s: float = SESSION_GAP_S) -> DataFrame:
    keys = ["broker_id", "client_id"]
    req = accepted_requests(parsed).select(*keys, F.col("recv_at").alias("t"))
    pieces = timeline.local_sessions(req, keys, gap_s)
    return (timeline.merge_sessions(pieces, keys, gap_s)
            .withColumnRenamed("n", "n_requests"))


def reconcile_request_log(log: DataFrame, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compare the request log with the broker lines after a stop.

    'missing': an accepted request up to the latest logged time with no log row;
    'duplicated': a msg_id in two or more log rows; 'orphan': a logged msg_id that
    is no broker line.
    """
    logged = log.filter(F.col("msg_id").isNotNull())
    counts = logged.groupBy("msg_id").agg(F.count(F.lit(1)).alias("n_log_rows"))
    horizon = logged.agg(F.max("logged_at")).first()[0]
    out = [counts.filter(F.col("n_log_rows") >= 2)
           .select("msg_id", F.lit("duplicated").alias("status"), "n_log_rows"),
           counts.join(lines.select("msg_id"), "msg_id", "left_anti")
           .select("msg_id", F.lit("orphan").alias("status"), "n_log_rows")]
    if horizon is not None:
        window = accepted_requests(parsed).filter(F.col("recv_at") <= F.lit(horizon))
        out.append(window.join(counts, "msg_id", "left_anti")
                   .select("msg_id", F.lit("missing").alias("status"),
                           F.lit(0).cast("long").alias("n_log_rows")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def approx_distinct_clients_daily(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    req = accepted_requests(parsed)
    return (req.groupBy(utc_day(F.col("recv_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.approx_count_distinct(F.struct("broker_id", "client_id"), rsd).alias("approx_clients")))


def heavy_request_names(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Request names making up at least `share` of all accepted requests.

    Counts are aggregated map-side, so a hot name costs one partial count per
    task; the reported counts are exact, well inside any heavy-hitter bound.
    """
    req = accepted_requests(parsed).select(request_name(F.col("text")).alias("name"))
    counts = req.groupBy("name").agg(F.count(F.lit(1)).alias("est_requests"))
    total = counts.agg(F.sum("est_requests")).first()[0] or 0
    return counts.filter(F.col("est_requests") >= F.lit(share * total))


def approx_latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    lat = latency.filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (lat.groupBy("broker_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("broker_id", "n", F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p95_ms")))


def lookup_outages(requests: DataFrame, replies: DataFrame, wait_s: int = 60) -> DataFrame:
    """Times when the lookup service stood still or fell behind: waits of over `wait_s` seconds that overlap or touch.

    requests: one row per msg_id with `recv_at`; replies: msg_id and published_at.  Waits that begin within
    the same `wait_s` seconds overlap, so they are first merged by that interval; what is left to
    merge in order has one row for each interval, however many requests waited.
    """
    answered = replies.where("published_at IS NOT NULL").groupBy("msg_id").agg(F.min("published_at").alias("published_at"))
    both = requests.select("msg_id", "recv_at").join(answered, "msg_id", "left")
    both = both.withColumn("slot", F.floor(F.unix_micros("recv_at") / F.lit(wait_s * MICROS_PER_SECOND)))
    wait = F.unix_micros("published_at") - F.unix_micros("recv_at")
    slots = both.groupBy("slot").agg(
        F.min(F.when(wait > wait_s * MICROS_PER_SECOND, F.col("recv_at"))).alias("session_start"),
        F.max(F.when(wait > wait_s * MICROS_PER_SECOND, F.col("published_at"))).alias("session_end"),
        F.count_if(wait > wait_s * MICROS_PER_SECOND).alias("n"))
    outages = timeline.merge_sessions(slots.where("n > 0").withColumn("service", F.lit(0)), ["service"], 0).drop("service")
    first, last = (F.floor(F.unix_micros(c) / F.lit(wait_s * MICROS_PER_SECOND)) for c in ("session_start", "session_end"))
    silent = (both.where("published_at IS NULL").select("slot", "recv_at")
              .join(outages.withColumn("slot", F.explode(F.sequence(first, last))), "slot")
              .where(F.col("recv_at").between(F.col("session_start"), F.col("session_end")))
              .groupBy("session_start").agg(F.count(F.lit(1)).alias("silent")))
    return (outages.join(silent, "session_start", "left")
            .select(F.col("session_start").alias("started_at"), F.col("session_end").alias("ended_at"), F.col("n").alias("n_delayed"),
                    F.coalesce("silent", F.lit(0)).cast("long").alias("n_unanswered")))
