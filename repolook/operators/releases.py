"""Releases of the trained name lookup: a new model goes into service only if it answers as well as the old one.

Every model has a folder of its own below a root, with the catalog rows it was trained on.  A release is
recorded last, as a version of a one-row table, so a run that stops half-way leaves the old model in service.

A model's outputs are its catalog's rows in class order, without gaps.  It can therefore never answer with a
class that was removed before it was trained.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.operators import classifier as clf
from repolook.operators.ordering import index_rows
from repolook.sources.versions import newest_version, save_version

#: Some 300 distinct names are all recalled after 30 steps.
ITERATIONS = 50
RECORD = "in_service string, candidate string, n_rows long, recalled_before long, recalled_by_candidate long"


def train(catalog: DataFrame, root: str, hidden: int = clf.DEFAULT_HIDDEN, max_iter: int = ITERATIONS,
          seed: int = clf.DEFAULT_SEED) -> str:
    """Train on a catalog of at most 1,000 rows and save the model below `root`; returns its folder."""
    spark, folder = catalog.sparkSession, f"{root.rstrip('/')}/models/{uuid.uuid4().hex}"
    columns = ["class_id", "key", "name", "description", "url"]
    index_rows(catalog.select(*columns), ["class_id"], "output").write.parquet(f"{folder}/catalog")
    outputs = spark.read.parquet(f"{folder}/catalog").select(F.col("output").cast("int").alias("class_id"), "key")
    clf.save_model(spark, clf.fit_lookup_classifier(outputs, hidden, max_iter, seed), f"{folder}/model", seed)
    return folder


def answers(folder: str, requests: DataFrame, text: str = "text") -> DataFrame:
    """Add the model's answer to every request: `answer`, a struct of class_id, name, description, url and score."""
    rows = requests.sparkSession.read.parquet(f"{folder}/catalog")
    asked = requests.select(F.struct(*requests.columns).alias("request"), F.col(text).alias("asked"))
    scored = clf.predict(clf.load_model(f"{folder}/model"), asked, "asked").withColumnRenamed("class_id", "output")
    # A model has at most 1,000 catalog rows.
    return (scored.join(F.broadcast(rows), "output")
            .select("request.*", F.struct("class_id", "name", "description", "url", "score").alias("answer")))


def in_service(spark: SparkSession, root: str) -> str | None:
    """The folder of the model in service below `root`, or None before the first release."""
    newest = newest_version(spark, f"{root.rstrip('/')}/releases")
    return spark.read.parquet(newest).first()["in_service"] if newest else None


def release(served: DataFrame, refreshed: DataFrame, root: str, **training) -> DataFrame:
    """Train on the refreshed catalog, compare with the model in service, and keep the better one.

    `refreshed` has a `status`; its removed rows are not learned.  Where no model is in service yet, one is
    trained on the `served` catalog first.  The new model is kept beside the old one in any case, but goes into
    service only if it answers at least as many keys with their own class.  Returns both answers to every row.

    Without served rows there is no old model, and its answers are null.  Without rows left to learn, the old
    model stays in service and the result is empty.
    """
    spark = refreshed.sparkSession
    listed = refreshed.where("status <> 'removed'").select("class_id", "key", "name", "description", "url", "status")
    old = in_service(spark, root)
    if old is None and not served.isEmpty():
        old = train(served, root, **training)
    if listed.isEmpty():
        return listed.select("class_id", "status", F.lit(None).cast("int").alias("old_class"),
                             F.lit(None).cast("int").alias("new_class"), F.lit(None).cast("double").alias("score"))
    new = train(listed, root, **training)
    asked = answers(new, listed.select("class_id", "status", "key"), "key").select(
        "class_id", "status", "key", F.col("answer.class_id").alias("new_class"), "answer.score")
    before = F.col("answer.class_id") if old else F.lit(None).cast("int")
    compared = (answers(old, asked, "key") if old else asked).select("class_id", "status", before.alias("old_class"), "new_class", "score")
    compared.write.parquet(f"{new}/answers")
    compared = spark.read.parquet(f"{new}/answers")
    n, kept, found = compared.agg(F.count(F.lit(1)), F.count_if(F.col("old_class") == F.col("class_id")),
                                  F.count_if(F.col("new_class") == F.col("class_id"))).first()
    record = (new if old is None or found >= kept else old, new, n, kept, found)
    save_version(spark.createDataFrame([record], RECORD), f"{root.rstrip('/')}/releases")
    return compared
