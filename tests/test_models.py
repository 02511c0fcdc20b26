"""Queries without reference SQL, checked against brute-force NumPy or Python versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from repolook.plans import broker, catalog, samples, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def xy(spark, tables):
    rows = samples.accepted_samples(spark, tables).select("line_id", "recv_at", "features", "label").collect()
    rows.sort(key=lambda r: r.line_id)
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    return rows, x, y


def test_least_squares(spark, tables, xy):
    _, x, y = xy
    a = np.hstack([x, np.ones((len(x), 1))])
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    got = samples.fit_linear_least_squares(spark, tables).first()
    assert got.n == len(y)
    assert got.weights + [got.bias] == pytest.approx(list(sol), rel=1e-7, abs=1e-7)
    assert got.rmse == pytest.approx(math.sqrt(np.mean((a @ sol - y) ** 2)), rel=1e-7)


def test_batch_gradient_descent(spark, tables, xy):
    _, x, y = xy
    w, b = np.zeros(4), 0.0
    want = []
    for step in range(1, 101):
        e = x @ w + b - y
        loss = float(np.mean(e * e) / 2)
        w, b = w - 1e-5 * (e @ x) / len(y), b - 1e-5 * float(np.mean(e))
        want.append((step, list(w), b, loss))
    got = sorted(samples.fit_linear_batch_gd(spark, tables).collect(), key=lambda r: r.step)
    assert len(got) == 100
    for g, (step, ww, bb, loss) in zip(got, want):
        assert g.step == step
        assert g.weights == pytest.approx(ww, rel=1e-9)
        assert g.bias == pytest.approx(bb, rel=1e-9)
        assert g.loss == pytest.approx(loss, rel=1e-9)


def test_fit_linear_stream_matches_sequential_steps(spark, tables, xy):
    rows, _, _ = xy
    windows = {}
    for r in rows:
        us = int(r.recv_at.timestamp() * 1_000_000)
        windows.setdefault(us - us % 2_000_000, []).append(r)
    w, b = np.zeros(4), 0.0
    want = []
    for start in sorted(windows):
        x = np.array([r.features for r in windows[start]])
        y = np.array([r.label for r in windows[start]])
        e = x @ w + b - y
        loss = float(np.mean(e * e) / 2)
        w, b = w - 1e-5 * (e @ x) / len(y), b - 1e-5 * float(np.mean(e))
        want.append((len(y), loss, list(w), b))
    got = streams.fit_linear_stream(spark, tables).collect()
    got.sort(key=lambda r: r.batch_start)
    assert len(got) == len(want)
    for g, (n, loss, ww, bb) in zip(got, want):
        assert g.n == n
        assert g.loss == pytest.approx(loss, rel=1e-8)
        assert g.weights == pytest.approx(ww, rel=1e-8, abs=1e-12)
        assert g.bias == pytest.approx(bb, rel=1e-8, abs=1e-12)


def _sig(z):
    return 0.5 * (1 + np.tanh(z / 2))


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _rank_ok(values, v, target, slack):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - slack <= target <= at_or_below + slack


def test_approx_label_quantiles(spark, tables, xy):
    _, _, y = xy
    got = samples.approx_label_quantiles(spark, tables).collect()
    assert sorted(r.q for r in got) == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in got:
        assert _rank_ok(y, r.value, r.q * len(y), 0.001 * len(y))


def test_approx_latency_quantiles(spark, tables):
    lat = {}
    for r in broker.reply_latency(spark, tables).filter("latency_ms is not null").collect():
        lat.setdefault(r.broker_id, []).append(r.latency_ms)
    got = broker.approx_latency_quantiles(spark, tables).collect()
    assert {r.broker_id for r in got} == set(lat)
    for r in got:
        v = lat[r.broker_id]
        assert r.n == len(v)
        slack = max(1, 0.01 * len(v))
        assert _rank_ok(v, r.p50_ms, 0.5 * len(v), slack)
        assert _rank_ok(v, r.p95_ms, 0.95 * len(v), slack)


def test_generated_samples(spark, tables):
    gen = samples.generate_linear_samples(spark, tables)
    rows = gen.collect()
    n = len(rows)
    ids = spark.read.parquet(f"{tables}/sample_lines.parquet").select("line_id").distinct().count()
    assert n == ids
    x = np.array([r.features for r in rows])
    noise = np.array([r.label for r in rows]) - (x @ np.array([2, 3, -1, 4.5]) + 10)
    assert (x >= -100).all() and (x < 100).all()
    assert np.all(np.abs(x.mean(axis=0)) < 231 / math.sqrt(n))
    assert abs(noise.mean()) < 2 / math.sqrt(n)
    assert abs(noise.std() - 0.5) < 0.05
    again = {r.line_id: r.value for r in gen.repartition(3).collect()}
    assert all(again[r.line_id] == r.value for r in rows)
    parsed = spark.createDataFrame([(r.line_id, 1, r.value) for r in rows[:200]], "line_id long, producer_id long, value string")
    from repolook.operators import regression as reg
    back = {r.line_id: r for r in reg.parse_samples(parsed.withColumn("recv_at", F.current_timestamp())).collect()}
    for r in rows[:200]:
        assert back[r.line_id].error is None
        assert back[r.line_id].features == r.features and back[r.line_id].label == r.label


def test_sampled_batch_gradient(spark, tables, xy):
    rows, _, _ = xy
    days = {}
    for r in rows:
        days.setdefault(r.recv_at.date(), []).append(r)
    got = samples.sampled_batch_gradient(spark, tables).collect()
    for g in got:
        n_total = len(days[g.day])
        assert g.n_total == n_total
        assert abs(g.n_sampled - 0.01 * n_total) <= 5 * math.sqrt(0.0099 * n_total) + 1
        y = np.array([r.label for r in days[g.day]])
        s = float(np.std(-y))
        assert abs(g.grad_b - float(np.mean(-y))) <= 5 * s / math.sqrt(g.n_sampled)


def test_log_requests_merges_once(spark, tables):
    first = broker.log_requests(spark, tables)
    n1 = first.count()
    existing = spark.read.parquet(f"{tables}/request_log.parquet")
    fresh = first.join(existing.select("log_id"), "log_id", "left_anti")
    assert fresh.count() == fresh.select("msg_id").distinct().count()
    assert first.select("log_id").distinct().count() == n1
    assert existing.exceptAll(first.select(*existing.columns)).count() == 0
    assert broker.log_requests(spark, tables).count() == n1
    logged = {r.msg_id for r in first.filter("msg_id is not null").select("msg_id").collect()}
    accepted = {r.msg_id for r in broker.extract_requests(spark, tables).filter("error is null").collect()}
    assert accepted <= logged


def test_approx_distinct_clients_within_bound(spark, tables):
    from repolook.plans import broker_sql
    from tests.compare import duck
    exact = {r.day: (r.n_requests, r.approx_clients) for r in duck(tables, broker_sql.EXACT_DISTINCT_CLIENTS_DAILY)
             .itertuples()}
    got = broker.approx_distinct_clients_daily(spark, tables).collect()
    assert len(got) == len(exact)
    import pandas as pd
    for r in got:
        n, clients = exact[pd.Timestamp(r.day)]
        assert r.n_requests == n
        assert abs(r.approx_clients - clients) <= 0.05 * clients
