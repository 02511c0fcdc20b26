"""Catalog versions, the sigmoid network, and backtests of the linear model."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolook.operators import catalog as cat
from repolook.operators import regression as reg
from repolook.operators import releases
from repolook.plans import catalog
from repolook.sources import versions


def test_classes_keep_their_numbers_over_refreshes(spark, scratch):
    row = "class_id int, key string, name string, description string, url string"
    served = spark.createDataFrame([(0, "a", "A", "old", "u"), (1, "b", "B", "x", "u"), (2, "a", "A", "new", "u"), (3, "gone", "Gone", "", "")], row)
    fresh = spark.createDataFrame([(5, "z", "Z", "", ""), (0, "b", "B", "x", "u"), (1, "a", "A", "new", "u"), (4, "a", "A", "later", "u"),
                                   (3, "c", "C", "", ""), (2, "", "", "", ""), (6, "c", "C", "again", "")], row)
    found = cat.refresh_catalog(served, fresh)
    rows = {r.class_id: (r.key, r.description, r.status) for r in found.collect()}
    assert rows == {0: ("a", "new", "changed"), 1: ("b", "x", "kept"), 2: ("a", "new", "kept"), 3: ("gone", "", "removed"),
                    4: ("", "", "added"), 5: ("c", "", "added"), 6: ("z", "", "added")}
    again = cat.refresh_catalog(found.drop("status"), fresh).collect()
    assert {(r.class_id, r.key) for r in again} == {(i, k) for i, (k, _, _) in rows.items()}
    assert {r.status for r in again} == {"kept", "removed"}
    assert cat.refresh_catalog(served.limit(0), fresh).agg(F.max("class_id")).first()[0] == 4


def test_readers_take_the_newest_complete_version(spark, scratch):
    assert versions.newest_version(spark, f"{scratch}/none") is None
    versions.save_version(spark.range(1), f"{scratch}/v")
    path = versions.save_version(spark.range(2), f"{scratch}/v")
    os.makedirs(f"{scratch}/v/99999999999999999999-half")  # a version that was never finished
    assert versions.newest_version(spark, f"{scratch}/v").endswith(path.rsplit("/", 1)[-1])


def test_second_refresh_starts_from_the_saved_catalog(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    first = catalog.refreshed(spark, tables, f"{scratch}/catalog")
    second = catalog.refreshed(spark, tables, f"{scratch}/catalog")
    assert {r.status for r in second.select("status").distinct().collect()} <= {"kept", "removed", "changed"}
    assert first.select("class_id", "key").exceptAll(second.select("class_id", "key")).count() == 0 and first.count() == second.count()


def test_better_model_goes_into_service(spark, scratch):
    row = "class_id int, key string, name string, description string, url string, status string"
    words = ["parser", "queue", "cache", "router", "shell", "graph", "index", "proxy"]
    served = spark.createDataFrame([(i, w, w.title(), "", "", "kept") for i, w in enumerate(words)], row)
    statuses = {1: "removed", 3: "changed"}
    fresh = spark.createDataFrame([(i, w, w.title(), "", "", statuses.get(i, "kept" if i < 8 else "added"))
                                   for i, w in enumerate([*words, "ledger", "beacon"])], row)
    learned = {"hidden": 16, "max_iter": 60}
    found = releases.release(served, fresh, f"{scratch}/r", **learned).collect()
    assert {r.class_id for r in found} == set(range(10)) - {1}
    assert all(r.new_class == r.class_id and 0 <= r.score <= 1 and r.old_class < 8 for r in found)
    good = releases.in_service(spark, f"{scratch}/r")
    asked = spark.createDataFrame([(7, "Ledger")], "class_id int, text string")  # a column that the answer has too
    assert [(r.class_id, r.answer.class_id, r.answer.name) for r in releases.answers(good, asked).collect()] == [(7, 8, "Ledger")]

    worse = releases.release(fresh, fresh, f"{scratch}/r", hidden=1, max_iter=1)
    assert worse.where("new_class = class_id").count() < worse.where("old_class = class_id").count() == 9
    assert worse.where("new_class = 1").count() == 0
    assert releases.in_service(spark, f"{scratch}/r") == good


def test_first_release_and_empty_catalog(spark, scratch):
    row = "class_id int, key string, name string, description string, url string, status string"
    fresh = spark.createDataFrame([(0, "one", "One", "", "", "added"), (1, "", "", "", "", "added")], row)
    assert releases.release(fresh.limit(0), fresh.limit(0), f"{scratch}/r").count() == 0
    assert releases.in_service(spark, f"{scratch}/r") is None
    found = releases.release(fresh.limit(0), fresh, f"{scratch}/r", hidden=4, max_iter=30).collect()
    assert [r.old_class for r in found] == [None, None] and releases.in_service(spark, f"{scratch}/r")


def test_backtest_fits_earlier_days_only(spark):
    rng = np.random.default_rng(3)
    rows, by_day = [], {}
    for day, n in ((1, 60), (2, 70), (4, 80), (5, 1)):
        for _ in range(n):
            x = rng.uniform(-100, 100, 4)
            y = float(x @ reg.TRUE_WEIGHTS + 10 + rng.normal(0, 0.5) + (300 if day == 4 else 0))
            by_day.setdefault(day, []).append((*x, 1.0, y))
            rows.append((dt.datetime(2026, 3, day, 12), x.tolist(), y))
    found = {r.day.day: r for r in reg.backtest(spark.createDataFrame(rows, "recv_at timestamp, features array<double>, label double")).collect()}
    assert [(found[d].n_train, found[d].n_test) for d in (1, 2, 4, 5)] == [(0, 60), (60, 70), (130, 80), (210, 1)]
    assert found[1].weights is None and found[2].loss is None
    for day, earlier in ((4, (1, 2)), (5, (1, 2, 4))):
        past = np.array([r for d in earlier for r in by_day[d]])
        v = np.linalg.lstsq(past[:, :5], past[:, 5], rcond=None)[0]
        own = np.array(by_day[day])
        assert [*found[day].weights, found[day].bias] == pytest.approx(v, rel=1e-9)
        assert found[day].loss == pytest.approx(np.mean((own[:, :5] @ v - own[:, 5]) ** 2) / 2, rel=1e-9)
