"""Laws of the operators: idempotence, round trips, independence from partitioning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolook.functions.text import clean_cell
from repolook.operators import catalog as cat
from repolook.operators import messages as msg
from repolook.operators.ordering import index_rows
from repolook.plans import broker, catalog


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_printable(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    once = df.select(clean_cell(F.col("c")).alias("c"))
    twice = once.select(clean_cell(F.col("c")).alias("c"))
    a = [r.c for r in once.collect()]
    assert a == [r.c for r in twice.collect()]
    for v in a:
        assert all(32 <= ord(ch) <= 126 for ch in v)
        assert "," not in v and "  " not in v and v == v.strip(" ")


def test_request_lines_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    lines = broker.render_request_lines(spark, tables)
    original = broker.dedupe_broker_lines(spark, tables).select("msg_id", F.col("value").alias("line"))
    assert lines.exceptAll(original.join(lines.select("msg_id"), "msg_id", "left_semi")).count() == 0


def test_extract_inverts_render(spark):
    # Made-up requests, including odd texts, for the test.
    texts = [("1", "red bolt"), ("03", "a--b"), ("x5", "-x"), ("", "text"), ("7", "  spaced  "), ("2", "中文")]
    df = spark.createDataFrame([(i, 1, 2, None, None, c, t) for i, (c, t) in enumerate(texts)],
                               "msg_id long, broker_id long, slot int, sent_at timestamp, recv_at timestamp, "
                               "client_id string, text string")
    rendered = df.select(*msg.LINE_COLUMNS[:-1], msg.render_request_line(F.col("client_id"), F.col("text")).alias("value"))
    back = {r.msg_id: (r.client_id, r.text) for r in msg.accepted_requests(msg.parse_lines(rendered)).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_index_rows_dense_over_many_partitions(spark):
    # Large enough that range sampling would be partial: the numbering must still be exact.
    df = spark.range(0, 600_000, 3).withColumnRenamed("id", "k").repartition(13)
    indexed = index_rows(df, ["k"], "idx", num_partitions=9)
    bad = indexed.filter(F.col("idx") != F.col("k") / 3).count()
    assert bad == 0
    assert indexed.count() == 200_000


def test_catalog_csv_parses_back(spark, data_dir, scratch):
    from repolook.sources.files import write_csv
    tables = os.path.join(data_dir, "odd")
    clean = catalog.clean_catalog(spark, tables)
    write_csv(clean, f"{scratch}/catalog", order_by="row_id", columns=cat.CATALOG_FIELDS)
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/catalog").fillna("")
    assert back.exceptAll(clean.select(*cat.CATALOG_FIELDS)).count() == 0
    assert clean.select(*cat.CATALOG_FIELDS).exceptAll(back).count() == 0
    lines = catalog.export_catalog_csv(spark, tables).filter("line_no > 0")
    assert lines.count() == clean.count()


def test_listing_csv_read_write(spark, scratch):
    from repolook.sources.files import read_delimited, read_listing_csv, write_csv
    # Made-up listing rows with quotes, commas and empty cells.
    rows = [("Tiny-Vector", 'Says "hi", twice', "https://repos.example.com/a/tiny-vector", "C", "1,204", ""),
            ("x", "", "https://repos.example.com/b/x", None, "3.4k", "2024-01-02")]
    df = spark.createDataFrame(rows, "name string, description string, url string, language string, "
                                     "stars string, updated string")
    write_csv(df.coalesce(1), f"{scratch}/listing")
    back = read_listing_csv(spark, f"{scratch}/listing").orderBy("row_id").collect()
    # An empty cell reads as missing, which the cleaner turns into 'nan'.
    assert [(r.name, r.description, r.stars) for r in back] == [(a, b or None, e) for a, b, _, _, e, _ in rows]
    blind = read_delimited(spark, f"{scratch}/listing").collect()
    # Read quote-blind, the quoted cell is cut at its inner comma and its quote marks stay.
    assert blind[0]["description"] == '"Says ""hi""'


def test_one_hot_and_positions(spark):
    from repolook.operators.catalog import select_positions
    from repolook.operators.network import one_hot
    df = spark.createDataFrame([(2, "a", "b")], "k int, x string, y string")
    assert df.select(one_hot(F.col("k"), 4).alias("t")).first().t == [0, 0, 1, 0]
    assert select_positions(df, [2, 0]).columns == ["y", "k"]
