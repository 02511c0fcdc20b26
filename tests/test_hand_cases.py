"""Small hand-worked cases with values worked out from the formulas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolook.functions import encode
from repolook.functions.text import clean_cell
from repolook.operators import messages as msg
from repolook.operators import network as net
from repolook.operators import online
from repolook.operators import regression as reg


def test_cleaning_cases(spark):
    cases = [("  fast ,  small  ", "fast small"), ("a\tb\nc", "abc"), ("café 😀 ok", "caf ok"),
             ('say "hi", now', 'say "hi" now'), ("中文", ""), (None, "nan"), ("NA", "NA"), ("1e5", "1e5")]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, c string")
    got = {r.i: r.v for r in df.select("i", clean_cell(F.col("c")).alias("v")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_encoding_cases(spark):
    df = spark.createDataFrame([("Open-Assistant",), ("",), ("abcdefghijklmnopqrstuvwxyz",), ("😀",)], "t string")
    got = [r.c for r in df.select(encode.codes(F.lower("t")).alias("c")).collect()]
    assert got[0] == [111, 112, 101, 110, 45, 97, 115, 115, 105, 115, 116, 97, 110, 116] + [32] * 6
    assert got[1] == [32] * 20
    assert got[2] == list(range(97, 117))
    assert got[3] == [128512] + [32] * 19
    bits = df.select(encode.bits(F.lit(" ")).alias("b")).first().b
    assert bits[:7] == [-1.0, 1.0, -1.0, -1.0, -1.0, -1.0, -1.0]
    assert len(bits) == 140
    emoji_bits = df.select(encode.bits(F.lit("😀")).alias("b")).first().b
    assert emoji_bits[:7] == [1.0] * 7


def test_message_cases(spark):
    # Made-up broker lines and connections for the test.
    lines = ["C---1--red bolt", "C---1--a--b", "C---1---x", "C---1--", "S---03--ok", "S---0--ok",
             "DISCONNECTED", "noise", " DISCONNECTED", "c---1--x", "S---x5--ok", "S---1 --ok", "C---5"]
    df = spark.createDataFrame([(i, 7, 2, None, None, v) for i, v in enumerate(lines)],
                               "msg_id long, broker_id long, slot int, sent_at timestamp, recv_at timestamp, value string")
    parsed = {r.msg_id: r for r in msg.parse_lines(df).collect()}
    assert (parsed[0].client_id, parsed[0].text) == ("1", "red bolt")
    assert (parsed[1].client_id, parsed[1].text) == ("1", "a--b")
    assert (parsed[2].client_id, parsed[2].text) == ("1", "-x")
    assert parsed[3].error == "empty_text"
    assert (parsed[4].client_no, parsed[4].body) == (3, "ok")
    assert (parsed[5].client_no, parsed[5].status) == (0, "reply")
    assert parsed[6].status == "control"
    assert parsed[7].kind == "ignored" and parsed[8].kind == "ignored" and parsed[9].kind == "ignored"
    assert parsed[10].error == "bad_client" and parsed[11].error == "bad_client"
    assert parsed[12].error == "no_separator"
    slots = spark.createDataFrame(
        [(10 + s, 7, s, "client" if s > 1 else "spark", f"h{s}", None, None) for s in (1, 2, 3, 4)] +
        [(12, 7, 3, "client", "h3", None, None)],
        "conn_id long, broker_id long, slot int, role string, peer_host string, opened_at timestamp, "
        "closed_at timestamp")
    registry = msg.number_clients(slots)
    assert sorted((r.client_no, r.slot) for r in registry.collect()) == [(1, 2), (2, 3), (3, 4)]
    routed = {r.msg_id: r for r in msg.route_replies(msg.accepted_replies(msg.parse_lines(df)), registry).collect()}
    assert routed[4].slot == 4 and routed[4].deliverable
    assert routed[5].slot is None and not routed[5].deliverable


def _samples(spark, values):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "line_id long, producer_id long, value string")
    return reg.parse_samples(df.withColumn("recv_at", F.lit("2026-03-01 00:00:00").cast("timestamp")))


def test_gradient_batch_case(spark):
    # Made-up sample lines for the test, several deliberately malformed.
    parsed = _samples(spark, ["1,2,3,4#33", "-1,0,2,0#6", "1,2,3,4", "1,x,3,4#5", "1,2#5", "NaN,2,3,4#5",
                              " 1.5 , 2 ,3, 4 # 7 ", "", "1e400,2,3,4#1", "1,2,3,4,5#1"])
    errors = {r.line_id: r.error for r in parsed.collect()}
    assert [errors[i] for i in range(2, 10)] == ["no_label", "not_number", "dimension", "not_finite", None,
                                                  "no_label", "not_finite", "dimension"]
    ok = reg.accepted(parsed).filter(F.col("line_id") < 2)
    g = reg.batch_gradient(ok).first()
    assert g.n == 2 and g.grad_w == [-13.5, -33.0, -55.5, -66.0] and g.grad_b == -19.5 and g.loss == 281.25
    t = reg.batch_gradient(ok, reg.TRUE_WEIGHTS, reg.TRUE_BIAS).first()
    assert t.grad_w == [0.0] * 4 and t.grad_b == 0.0 and t.loss == 0.0
    line = ok.sparkSession.createDataFrame([g]).select(
        reg.gradient_report_line(F.col("grad_b"), F.col("grad_w"), F.col("loss"))).first()[0]
    assert line == "Grad: gB: -19.5 gW: -13.5 -33.0 -55.5 -66.0 error = 281.25"
    sums = ok.groupBy(F.lit(0).cast("timestamp").alias("batch_start")).agg(F.array(*reg.gram_sums()).alias("sums"))
    steps = online.day_steps(sums.withColumn("day", F.to_date("batch_start")), reg.DECLARED_RATE)
    step = online.trajectory(steps, reg.DECLARED_RATE).first()
    assert step.weights == pytest.approx([0.000135, 0.00033, 0.000555, 0.00066], rel=1e-12)
    assert step.bias == pytest.approx(0.000195, rel=1e-12)
    assert step.loss == pytest.approx(281.25, rel=1e-12)


def test_empty_batch_gives_no_row(spark):
    # A made-up malformed line.
    parsed = _samples(spark, ["bad line"])
    assert reg.batch_gradient(reg.accepted(parsed)).count() == 0


def test_network_step_case(spark):
    w1 = np.zeros((2, 2))
    w2 = np.array([[1.0, -1.0], [-1.0, 1.0]])
    rows = spark.createDataFrame([([1.0, 2.0], 0)], "x array<double>, target int")
    got = {(r.layer, r.out_idx, r.in_idx): r for r in net.gradient_step(rows, w1, w2).collect()}
    assert got[(1, 0, 0)].loss == pytest.approx(0.25)
    new_w1 = [got[(1, o, i)].new_weight for o in range(2) for i in range(2)]
    new_w2 = [got[(2, o, i)].new_weight for o in range(2) for i in range(2)]
    assert new_w1 == pytest.approx([0.0625, 0.125, -0.0625, -0.125])
    assert new_w2 == pytest.approx([1.0625, -0.9375, -1.0625, 0.9375])
    scored = net.top_class_scores(rows, w1, w2).first()
    assert scored.class_id == 0 and scored.score == pytest.approx(0.5)


def test_reply_body_round_trip(spark):
    bodies = ["Name: a   DESCRIPTION: b   Link: c", "Name: a   DESCRIPTION: x   Link: y   Link: c",
              "Name:    DESCRIPTION:    Link: ", "nothing", "Name: a   Link: c   DESCRIPTION: b"]
    df = spark.createDataFrame(list(enumerate(bodies)), "msg_id long, body string")
    got = {r.msg_id: r for r in msg.parse_reply_bodies(df).collect()}
    for i in (0, 1, 2):
        r = got[i]
        assert f"Name: {r.name}   DESCRIPTION: {r.description}   Link: {r.url}" == bodies[i]
    assert got[1].url == "c" and got[1].description == "x   Link: y"
    assert got[3].error == "layout" and got[4].error == "layout"
