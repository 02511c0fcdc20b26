"""Streams: several micro-batches with replays across them, and restarts, give the batch result once."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repolook.plans import broker, samples
from repolook.streaming import jobs
from tests.compare import mismatches, rows, spark_pdf


@pytest.fixture(scope="module")
def split_tables(data_dir, tmp_path_factory):
    """The sf0.001 tables, with broker and sample lines cut into three files each; every
    third file repeats some lines of the one before, as replays do."""
    src = os.path.join(data_dir, "sf0.001")
    out = tmp_path_factory.mktemp("split")
    for name in ("broker_lines", "sample_lines", "broker_slots", "request_log", "repo_listing", "linear_models"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name in ("broker_lines", "sample_lines"):
            folder = out / f"{name}.parquet"
            folder.mkdir()
            n = table.num_rows
            cuts = [0, n // 3, 2 * n // 3, n]
            for i in range(3):
                part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
                if i > 0:
                    part = pa.concat_tables([table.slice(max(cuts[i] - 20, 0), 20), part])
                pq.write_table(part, folder / f"part-{i}.parquet")
                os.utime(folder / f"part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        else:
            pq.write_table(table, out / f"{name}.parquet")
    return str(out)


def _same(a_df, b_df):
    cols = list(a_df.columns)
    return not mismatches(rows(spark_pdf(a_df), cols), rows(spark_pdf(b_df.select(*cols)), cols))


def test_dedupe_stream_over_batches_and_restart(spark, split_tables, scratch):
    out, ck = f"{scratch}/dedupe", f"{scratch}/dedupe_ck"
    jobs.run_dedupe(spark, split_tables, out, ck, max_files=1)
    assert spark.read.parquet(f"{out}/lines").select("batch_id").distinct().count() == 3
    result = jobs.dedupe_result(spark, out)
    assert result.count() == result.select("msg_id").distinct().count()
    assert _same(result, broker.dedupe_broker_lines(spark, split_tables))
    jobs.run_dedupe(spark, split_tables, out, ck, max_files=1)
    assert jobs.dedupe_result(spark, out).count() == result.count()


def test_replayed_batch_overwrites_its_own_output(spark, split_tables, scratch):
    out, ck = f"{scratch}/rate", f"{scratch}/rate_ck"
    jobs.run_request_rate(spark, split_tables, out, ck, max_files=1)
    cols = ["broker_id", "window_start", "window_end", "n_requests"]
    before = rows(spark_pdf(jobs.request_rate_result(spark, out)), cols)
    # Simulate a crash after the last batch wrote its output but before the checkpoint
    # recorded it: drop that batch's commit so the stream runs it again.
    commits = os.path.join(ck, "commits")
    for name in sorted(os.listdir(commits)):
        if name.startswith("2") or name.startswith(".2"):
            os.remove(os.path.join(commits, name))
    jobs.run_request_rate(spark, split_tables, out, ck, max_files=1)
    spark.catalog.clearCache()
    after = rows(spark_pdf(jobs.request_rate_result(spark, out).select(*cols)), cols)
    assert not mismatches(after, before)


def test_gradient_and_sessions_streams_equal_batch(spark, split_tables, scratch):
    jobs.run_gradient(spark, split_tables, f"{scratch}/g", f"{scratch}/g_ck", max_files=1)
    assert _same(jobs.gradient_result(spark, f"{scratch}/g"), samples.batch_gradient(spark, split_tables))
    jobs.run_client_sessions(spark, split_tables, f"{scratch}/s", f"{scratch}/s_ck", max_files=1)
    assert _same(jobs.client_sessions_result(spark, f"{scratch}/s"), broker.client_sessions(spark, split_tables))
    jobs.run_top_names_hourly(spark, split_tables, f"{scratch}/t", f"{scratch}/t_ck", max_files=1)
    assert jobs.top_names_hourly_result(spark, f"{scratch}/t").count() > 0
    quarantined = spark.read.parquet(f"{scratch}/g/quarantine")
    parsed = samples.parse_samples(spark, split_tables).filter(F.col("error").isNotNull())
    assert quarantined.count() == parsed.count()


def test_log_stream_adds_each_request_once(spark, split_tables, scratch):
    from repolook.sources import request_log as log_sink
    from repolook.sources.tables import read_table
    path = f"{scratch}/log"
    log_sink.seed_log(spark, read_table(spark, split_tables, "request_log"), path)
    jobs.run_log_requests(spark, split_tables, path, f"{scratch}/log_ck", max_files=1)
    streamed = log_sink.read_log(spark, path)
    existing = read_table(spark, split_tables, "request_log")
    new = streamed.join(existing.select("log_id"), "log_id", "left_anti")
    assert new.count() == new.select("msg_id").distinct().count()
    logged_before = {r.msg_id for r in existing.filter("msg_id is not null").collect()}
    accepted = {r.msg_id for r in broker.extract_requests(spark, split_tables).filter("error is null").collect()}
    assert {r.msg_id for r in new.collect()} == accepted - logged_before


def test_fit_linear_state_saved_per_batch(spark, split_tables, scratch):
    out = f"{scratch}/fit"
    jobs.run_fit_linear(spark, split_tables, out, f"{scratch}/fit_ck", max_files=1)
    states = spark.read.parquet(f"{out}/state").orderBy("batch_id").collect()
    assert jobs.latest_state(spark, out).first().batch_id == 2
    assert [s.batch_id for s in states] == [0, 1, 2]
    final = jobs.fit_linear_result(spark, out).orderBy(F.desc("batch_start")).first()
    assert states[-1].weights == pytest.approx(final.weights, rel=1e-9)
    whole = f"{scratch}/fit_whole"
    jobs.run_fit_linear(spark, split_tables, whole, f"{scratch}/fit_whole_ck")
    a = jobs.fit_linear_result(spark, out).orderBy("batch_start").collect()
    b = jobs.fit_linear_result(spark, whole).orderBy("batch_start").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.batch_start == y.batch_start and x.n == y.n
        assert x.weights == pytest.approx(y.weights, rel=1e-9, abs=1e-15)
        assert x.loss == pytest.approx(y.loss, rel=1e-9)


def _stop_before_publishing(out, ck, batch):
    """As after a stop between computing and publishing: the batch's reports and its commit are missing."""
    os.remove(os.path.join(ck, "commits", str(batch)))
    crc = os.path.join(ck, "commits", f".{batch}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    shutil.rmtree(os.path.join(out, "reports", f"batch_id={batch}"), ignore_errors=True)


def test_gradient_reports_are_published_once_as_windows_close(spark, split_tables, scratch):
    out, ck = f"{scratch}/g", f"{scratch}/g_ck"
    jobs.run_gradient(spark, split_tables, out, ck, max_files=1, close=False)
    published = jobs.gradient_reports(spark, out).collect()
    starts = [r.batch_start for r in published]
    windows = [r.batch_start for r in jobs.gradient_result(spark, out).collect()]
    youngest = spark.read.parquet(f"{out}/clock").agg(F.max("seen_to")).first()[0]
    closed = {w for w in windows if (youngest - w).total_seconds() >= jobs.LATENESS_S + 2}
    assert len(starts) == len(set(starts)) and set(starts) == closed and closed != set(windows)
    batches = spark.read.parquet(f"{out}/reports").select("batch_id").distinct().count()
    assert batches == 3  # reports come out while the stream runs, not at its end
    _stop_before_publishing(out, ck, 2)
    jobs.run_gradient(spark, split_tables, out, ck, max_files=1, close=False)
    spark.catalog.clearCache()
    assert sorted(jobs.gradient_reports(spark, out).collect()) == sorted(published)
    for _ in range(2):
        jobs.run_gradient(spark, split_tables, out, ck, max_files=1)
        assert sorted(r.batch_start for r in jobs.gradient_reports(spark, out).collect()) == sorted(windows)


def test_text_monitor_reports_each_file_once_in_any_order(spark, scratch):
    # Sample lines made up for the test; the last file has no hour in its path.
    days = {"2026-03-01T05": ["1,2,3,4#5", "1,2,3,4#5", "bad", ""], "2026-03-01T04": ["0.5,0,0,1#-2", "NaN,1,1,1#1"],
            "2026-03-02T00": ["only bad lines"], "unnamed": ["1,2,3,4#5"]}
    for name, order in (("a", list(days)), ("b", list(reversed(days)))):
        folder = f"{scratch}/{name}"
        for i, hour in enumerate(order):
            os.makedirs(f"{folder}/{hour}")
            lines = days[hour] if name == "a" else days[hour][::-1]
            with open(f"{folder}/{hour}/lines.txt", "w") as f:
                f.write("".join(line + "\n" for line in lines))
            os.utime(f"{folder}/{hour}/lines.txt", (1_000_000 + i, 1_000_000 + i))
        out, ck = f"{scratch}/{name}_out", f"{scratch}/{name}_ck"
        jobs.run_text_monitor(spark, folder, out, ck, max_files=1)
        _stop_before_publishing(out, ck, 3)
        jobs.run_text_monitor(spark, folder, out, ck, max_files=1)
        spark.catalog.clearCache()
        found = {r.batch_start.strftime("%dT%H"): (r.n, list(r.grad_w), r.grad_b, r.loss) for r in jobs.text_monitor_result(spark, out).collect()}
        assert found == {"01T05": (2, [-5.0, -10.0, -15.0, -20.0], -5.0, 12.5), "01T04": (1, [1.0, 0.0, 0.0, 2.0], 2.0, 2.0)}
        lines = {r.batch_start.strftime("%dT%H"): r.line for r in jobs.gradient_reports(spark, out).collect()}
        assert lines["01T05"] == "Grad: gB: -5.0 gW: -5.0 -10.0 -15.0 -20.0 error = 12.5" and len(lines) == 2
        reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/rejected").collect())
        assert reasons == ["no_hour", "no_label", "no_label", "no_label", "not_finite"]


def test_log_reads_only_the_ranges_of_a_batch(spark, scratch):
    from repolook.sources import request_log as log_sink
    size, path = log_sink.IDS_PER_FOLDER, f"{scratch}/log"
    old = spark.range(40).select("id", (F.col("id") % 20 * size).alias("msg_id"), F.lit("1").alias("cliente"), F.lit("x").alias("texto"),
                                 F.current_timestamp().alias("logged_at")).withColumnRenamed("id", "log_id")
    nulls = old.limit(3).withColumn("msg_id", F.lit(None).cast("long"))
    log_sink.seed_log(spark, old.unionByName(nulls), path)
    requests = spark.createDataFrame([(3 * size, "1", "again"), (3 * size + 1, "1", "new"), (3 * size + 1, "1", "new")], "msg_id long, client_id string, text string")
    log = spark.read.parquet(path)
    read = log_sink.logged_in(log, [3])
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id_range" in plan or "PartitionFilters: [(id_range" in plan, plan
    assert read.count() == 2 and len(read.select(F.input_file_name()).distinct().collect()) <= 2
    assert log_sink.append_new_requests(spark, requests, path) == 1
    assert log_sink.append_new_requests(spark, requests, path) == 0
    assert log_sink.read_log(spark, path).count() == 44


def test_late_sample_rewrites_its_own_day_only(spark, scratch):
    import datetime as dt
    rng, rows = np.random.default_rng(5), []
    for day in (1, 2, 3):
        for i in range(40):
            x = np.round(rng.uniform(-100, 100, 4), 3)
            line = ",".join(map(str, x)) + f"#{x @ [2, 3, -1, 4.5] + 10 + rng.normal(0, 0.5)}"
            rows.append((len(rows), 1, dt.datetime(2026, 3, day, 10, 0, i // 3), line))
    schema = "line_id long, producer_id long, recv_at timestamp, value string"
    late, table = rows.pop(5), f"{scratch}/tables/sample_lines.parquet"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table)
    out, ck = f"{scratch}/fit", f"{scratch}/ck"
    jobs.run_fit_linear(spark, f"{scratch}/tables", out, ck)
    before = {d: os.listdir(f"{out}/steps/{d}") for d in os.listdir(f"{out}/steps") if d.startswith("day=")}
    spark.createDataFrame([late], schema).coalesce(1).write.mode("append").parquet(table)
    jobs.run_fit_linear(spark, f"{scratch}/tables", out, ck)
    spark.catalog.clearCache()
    changed = [d for d in before if os.listdir(f"{out}/steps/{d}") != before[d]]
    assert changed == ["day=2026-03-01"]
    v, windows = np.zeros(5), {}
    for _, _, at, line in rows + [late]:
        x, y = line.split("#")
        windows.setdefault(at.replace(second=at.second // 2 * 2), []).append([*map(float, x.split(",")), 1.0, float(y)])
    for r in jobs.fit_linear_result(spark, out).orderBy("batch_start").collect():
        own = np.array(windows.pop(r.batch_start))
        error = own[:, :5] @ v - own[:, 5]
        assert r.n == len(own) and r.loss == pytest.approx(np.mean(error ** 2) / 2, rel=1e-9)
        v = v - 1e-5 * error @ own[:, :5] / len(own)
        assert [*r.weights, r.bias] == pytest.approx(v, rel=1e-9)
    assert not windows
