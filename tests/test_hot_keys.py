"""One name that fills most of a table must not fill one task."""

from pyspark.sql import functions as F

from repolook.operators import classifier as clf

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_exact_match_splits_a_popular_name(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        catalog = spark.range(200).select(
            F.col("id").cast("int").alias("class_id"), F.concat(F.lit("repo-"), "id").alias("key"),
            F.concat(F.lit("Repo-"), "id").alias("name"), F.lit("d").alias("description"), F.lit("u").alias("url"))
        requests = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("msg_id"),
            F.when(F.col("id") % 10 < 9, "REPO-7").otherwise(F.concat(F.lit("repo-"), F.col("id") % 400)).alias("text"))
        matched = clf.exact_match(requests, catalog).select("msg_id", "class_id", "n_candidates")
        rows = matched.collect()
        plan = matched._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 60_000
    for r in rows:
        wanted = 7 if r.msg_id % 10 < 9 else r.msg_id % 400
        assert (r.class_id, r.n_candidates) == ((wanted, 1) if wanted < 200 else (None, 0))
    assert "skew=true" in plan
