"""Edge cases on small tables made up for the tests: line breaks, refusals, file order, lateness, registries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolook.__main__ import main
from repolook.functions.parse import is_number_text, strict_int
from repolook.operators import messages as msg
from repolook.operators import regression as reg
from repolook.operators import traffic
from repolook.sources import files


def test_numbers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1\n2",), (" 12",)], "t string")
    assert [tuple(r) for r in df.select(strict_int(F.col("t")), is_number_text(F.col("t"))).collect()] == [
        (12, True), (None, False), (None, False), (None, False)]
    lines = spark.createDataFrame([(1, 1, 2, None, None, "S---12\n--body")],
                                  "msg_id long, broker_id long, slot int, sent_at timestamp, recv_at timestamp, value string")
    assert msg.parse_lines(lines).first()["error"] == "bad_client"


def test_csv_rows_keep_the_order_of_files_and_lines(spark, scratch):
    import os
    os.makedirs(f"{scratch}/csv")
    names = []
    for file, n in (("a.csv", 5), ("b.csv", 500), ("c.csv", 3)):
        with open(f"{scratch}/csv/{file}", "w") as f:
            f.write("name,description,url,language,stars,updated\n")
            for i in range(n):
                names.append(f"{file}-{i}")
                f.write(f"{names[-1]},d,u,x,1,2026-01-01\n")
    rows = files.read_listing_csv(spark, f"{scratch}/csv").orderBy("row_id").collect()
    assert [r["name"] for r in rows] == names
    assert [r["row_id"] for r in rows] == list(range(508))
    main(["clean-catalog", "--csv", f"{scratch}/csv", "--out", f"{scratch}/clean", "--first-n", "7"])
    assert spark.read.option("header", True).csv(f"{scratch}/clean").count() == 7


def test_lateness_follows_arrival(spark):
    def at(minutes): return dt.datetime(2026, 3, 1, 12) + dt.timedelta(minutes=minutes)
    # (arrival, sending): the third was sent 11 minutes before the latest sending seen until then.
    rows = [(1, at(0), at(0)), (2, at(20), at(20)), (3, at(21), at(9)), (4, at(22), at(10)), (5, at(1), at(-30))]
    df = spark.createDataFrame(rows, "msg_id long, recv_at timestamp, sent_at timestamp")
    for parts in (1, 5):
        found = traffic.late_requests(df.repartition(parts), 600).collect()
        assert {r["msg_id"] for r in found if r["is_late"]} == {3, 5}


def test_client_ranks_share_places(spark):
    rows = [(i, 1, dt.datetime(2026, 3, 1), c, "request") for i, c in enumerate("aaabbbcc" + "d")]
    df = spark.createDataFrame(rows, "msg_id long, broker_id long, recv_at timestamp, client_id string, status string")
    assert {r["client_id"]: r["rank_no"] for r in traffic.client_activity_rank(df).collect()} == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_models_are_evaluated_in_one_scan(spark):
    samples = spark.createDataFrame([(d, [float(d + i), 2.0 * i, -1.0, i * i / 7], 3.0 * i - d) for d in (1, 2) for i in range(20)],
                                    "day int, features array<double>, label double")
    models = [(i, [0.1 * i, 2.0, -0.3, 4.5], 10.0 - i) for i in range(50)]
    schema = "model_id long, weights array<double>, bias double"
    found = reg.gradient_by_model(samples, spark.createDataFrame(models + [(99, [1.0], 0.0), (98, [0.0] * 4, None)], schema), F.col("day"), "day")
    assert found.count() == 100
    rows = samples.collect()
    for r in found.collect():
        _, w, b = models[r["model_id"]]
        mine = [(s["features"], sum(x * y for x, y in zip(w, s["features"])) + b - s["label"]) for s in rows if s["day"] == r["day"]]
        assert r["loss"] == pytest.approx(sum(e * e for _, e in mine) / len(mine) / 2, rel=1e-9)
        assert r["grad_b"] == pytest.approx(sum(e for _, e in mine) / len(mine), rel=1e-9, abs=1e-9)
        assert r["grad_w"][1] == pytest.approx(sum(e * x[1] for x, e in mine) / len(mine), rel=1e-9, abs=1e-9)
    assert reg.gradient_by_model(samples, spark.createDataFrame([], schema), F.col("day"), "day").count() == 0
