"""Broker message handling: classify lines, extract requests and replies,
number clients, route replies and render wire lines.

Wire forms:
  request   ``C---<client>--<text>``
  reply     ``S---<client>--<body>``
  control   the whole line ``DISCONNECTED`` or ``DISCONNECT``
Anything else is ignored and quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions.parse import strict_int
from repolook.functions.timecols import batch_start, utc_day

TAG_SEP = "---"
FIELD_SEP = "--"
REQUEST_TAG = "C"
REPLY_TAG = "S"
CONTROL_WORDS = ("DISCONNECTED", "DISCONNECT")

LINE_COLUMNS = ["msg_id", "broker_id", "slot", "sent_at", "recv_at", "value"]


def dedupe_lines(lines: DataFrame, key: str = "msg_id") -> DataFrame:
    """One row per key.  Replayed lines repeat every column, so any copy will do."""
    return lines.dropDuplicates([key])


def _after(c, pos, sep_len):
    return c.substr(pos + F.lit(sep_len), F.length(c) + F.lit(1))


def _before(c, pos):
    return c.substr(F.lit(1), pos - F.lit(1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each line and extract request and reply fields, in one projection.

    Adds: kind (request, reply, control, ignored), payload, client_id and text
    (requests), client_no and body (replies), error, and status: 'request' or
    'reply' for accepted ones, 'control', or 'bad' for lines to quarantine.
    """
    value = F.col("value")
    tpos = F.locate(TAG_SEP, value)
    tag = _before(value, tpos)
    kind = (F.when((tpos > 0) & (tag == REQUEST_TAG), "request")
            .when((tpos > 0) & (tag == REPLY_TAG), "reply")
            .when(value.isin(*CONTROL_WORDS), "control")
            .otherwise("ignored"))
    df = lines.withColumn("kind", kind).withColumn(
        "payload", F.when(F.col("kind").isin("request", "reply"), _after(value, tpos, len(TAG_SEP))))
    payload = F.col("payload")
    fpos = F.locate(FIELD_SEP, payload)
    head = _before(payload, fpos)
    rest = _after(payload, fpos, len(FIELD_SEP))
    is_req = F.col("kind") == "request"
    is_rep = F.col("kind") == "reply"
    error = (F.when((is_req | is_rep) & (fpos == 0), "no_separator")
             .when(is_req & (F.length(rest) == 0), "empty_text")
             .when(is_rep & strict_int(head).isNull(), "bad_client"))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    df = (df.withColumn("client_id", F.when(is_req & ok, head))
            .withColumn("text", F.when(is_req & ok, rest))
            .withColumn("client_no", F.when(is_rep & ok, strict_int(head)))
            .withColumn("body", F.when(is_rep & ok, rest)))
    status = (F.when(F.col("kind") == "control", "control")
              .when(F.col("kind") == "ignored", "bad")
              .when(~ok, "bad")
              .otherwise(F.col("kind")))
    return df.withColumn("status", status)


# A request with a separator and some text after it; a reply that starts with a whole number.
ACCEPTED_REQUEST = r"(?s)\AC---.*?--."
ACCEPTED_REPLY = r"\AS---[+-]?[0-9]+--"


def accepted_lines(lines: DataFrame, *statuses: str) -> DataFrame:
    """The accepted requests and replies among raw lines, with the fields `parse_lines` gives them.

    Lines are chosen by the raw text, so that the filter runs first and the fields are cut
    out once.  Filtering on the status column instead would copy the whole parser into the filter.
    """
    value = F.col("value")
    payload = value.substr(F.lit(len(REQUEST_TAG + TAG_SEP) + 1), F.length(value))
    pos = F.locate(FIELD_SEP, payload)
    head, rest = _before(payload, pos), _after(payload, pos, len(FIELD_SEP))
    is_request = value.startswith(REQUEST_TAG)
    wanted = F.lit(False)
    if "request" in statuses:
        wanted = wanted | value.rlike(ACCEPTED_REQUEST)
    if "reply" in statuses:
        wanted = wanted | (value.rlike(ACCEPTED_REPLY) & head.try_cast("int").isNotNull())
    return lines.where(wanted).select(
        "*", F.when(is_request, head).alias("client_id"), F.when(is_request, rest).alias("text"),
        F.when(~is_request, head.try_cast("int")).alias("client_no"), F.when(~is_request, rest).alias("body"),
        F.when(is_request, "request").otherwise("reply").alias("status"))


def classify_lines(parsed: DataFrame) -> DataFrame:
    return parsed.select("msg_id", "broker_id", "slot", "recv_at", "kind", "payload")


def extract_requests(parsed: DataFrame) -> DataFrame:
    """Request lines as client id and text; error is set on lines that cannot be answered."""
    return (parsed.filter(F.col("kind") == "request")
            .select("msg_id", "broker_id", "slot", "sent_at", "recv_at", "client_id", "text", "error"))


REQUEST_COLUMNS = ["msg_id", "broker_id", "slot", "sent_at", "recv_at", "client_id", "text"]
REPLY_COLUMNS = ["msg_id", "broker_id", "slot", "recv_at", "client_no", "body"]


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Accepted requests, with those of `REQUEST_COLUMNS` that `parsed` holds."""
    return parsed.filter(F.col("status") == "request").select(*[c for c in REQUEST_COLUMNS if c in parsed.columns])


def extract_replies(parsed: DataFrame) -> DataFrame:
    """Reply lines as the addressed client number and body; error marks unusable ones."""
    return (parsed.filter(F.col("kind") == "reply")
            .select("msg_id", "broker_id", "recv_at", "client_no", "body", "error"))


def accepted_replies(parsed: DataFrame) -> DataFrame:
    """Accepted replies, with those of `REPLY_COLUMNS` that `parsed` holds."""
    return parsed.filter(F.col("status") == "reply").select(*[c for c in REPLY_COLUMNS if c in parsed.columns])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are neither usable requests, usable replies nor control lines, with the reason."""
    reason = F.when(F.col("kind") == "ignored", "ignored").otherwise(F.col("error"))
    return (parsed.filter(F.col("status") == "bad")
            .select("msg_id", "broker_id", "recv_at", "value", reason.alias("reason")))


def number_clients(slots: DataFrame) -> DataFrame:
    """Client numbers per broker: 1, 2, 3 in connection order over slots 2 and up.

    Slot 1 is the lookup engine's receiver.  Copies of a connection row count
    once, so numbering the same input again gives the same registry.
    """
    w = Window.partitionBy("broker_id").orderBy("slot", "opened_at", "conn_id")
    return (slots.dropDuplicates(["conn_id"])
            .filter(F.col("slot") >= 2)
            .withColumn("client_no", F.row_number().over(w).cast("int"))
            .select("broker_id", "client_no", "slot", "conn_id", "peer_host"))


def route_replies(replies: DataFrame, registry: DataFrame) -> DataFrame:
    """Address each accepted reply to its client's connection; unmatched replies are kept."""
    reg = registry.select("broker_id", "client_no", "slot", "conn_id")
    return (replies.drop("slot")
            .join(reg, ["broker_id", "client_no"], "left")
            .select("msg_id", "broker_id", "client_no", "slot", "conn_id",
                    F.col("conn_id").isNotNull().alias("deliverable"), "body"))


def delivery_by_day(replies: DataFrame, registry: DataFrame) -> DataFrame:
    """Per broker and UTC day of arrival: accepted replies, how many reached a client slot,
    how many had no such client, and the delivered share."""
    known = registry.select("broker_id", "client_no", F.lit(True).alias("known"))
    return (replies.join(known, ["broker_id", "client_no"], "left")
            .withColumn("deliverable", F.coalesce("known", F.lit(False)))
            .groupBy("broker_id", utc_day(F.col("recv_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_replies"),
                 F.count(F.when(F.col("deliverable"), 1)).alias("n_delivered"),
                 F.count(F.when(~F.col("deliverable"), 1)).alias("n_undeliverable"))
            .withColumn("delivered_share", F.col("n_delivered") / F.col("n_replies")))


def first_request_per_batch(requests: DataFrame, seconds: int = 2) -> DataFrame:
    """Per broker and arrival batch, the earliest accepted request (ties: smallest msg_id)."""
    return (requests.withColumn("batch_start", batch_start(F.col("recv_at"), seconds))
            .groupBy("broker_id", "batch_start")
            .agg(F.min_by(F.struct("msg_id", "client_id", "text"),
                          F.struct("recv_at", "msg_id")).alias("first"),
                 F.count(F.lit(1)).alias("n_requests"))
            .select("broker_id", "batch_start", "first.msg_id", "first.client_id",
                    "first.text", "n_requests"))


def render_request_line(client_id, text):
    return F.concat(F.lit(REQUEST_TAG + TAG_SEP), client_id, F.lit(FIELD_SEP), text)


def render_reply_line(client_id, name, description, url):
    return F.concat(F.lit(REPLY_TAG + TAG_SEP), client_id, F.lit(FIELD_SEP + "Name: "), name,
                    F.lit("   DESCRIPTION: "), description, F.lit("   Link: "), url)


def render_result_line(name, description, url):
    return F.concat(F.lit("Name: "), name, F.lit("   DESCRIPTION:"), description,
                    F.lit("   LINK:"), url)


NAME_MARK = "Name: "
DESCRIPTION_MARK = "   DESCRIPTION: "
LINK_MARK = "   Link: "


def parse_reply_bodies(replies: DataFrame) -> DataFrame:
    """Split reply bodies into the name, description and link they carry."""
    body = F.col("body")
    dpos = F.locate(DESCRIPTION_MARK, body, len(NAME_MARK) + 1)
    url = F.substring_index(body, LINK_MARK, -1)
    lpos = F.length(body) - F.length(url) - F.lit(len(LINK_MARK) - 1)
    in_layout = (body.startswith(NAME_MARK) & (dpos > 0) & body.contains(LINK_MARK)
                 & (lpos >= dpos + F.lit(len(DESCRIPTION_MARK))))
    name = body.substr(F.lit(len(NAME_MARK) + 1), dpos - F.lit(len(NAME_MARK) + 1))
    desc_start = dpos + F.lit(len(DESCRIPTION_MARK))
    description = body.substr(desc_start, lpos - desc_start)
    return replies.select(
        "msg_id",
        F.when(in_layout, name).alias("name"),
        F.when(in_layout, description).alias("description"),
        F.when(in_layout, url).alias("url"),
        F.when(~in_layout, F.lit("layout")).alias("error"))
