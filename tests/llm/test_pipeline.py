"""The pipeline on documents without labels, and odd labels in its operators."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from repolook.llm import language_id, quality_rules


def test_corpus_without_language_labels_is_kept(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    changed = docs.withColumn("lang", F.lit(None).cast("string")).withColumn(
        "doc_id", F.when(F.col("doc_id") != docs.agg(F.min("doc_id")).first()[0], F.col("doc_id")))
    changed.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count()
    usual = corpus_pipeline.run(spark, tables).select("doc_id").distinct().count()
    assert kept >= 0.9 * usual > 0


def test_thousands_of_junk_languages(spark):
    junk = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit("junk"), "id").alias("lang"), F.lit("some words " * 30).alias("text"))
    real = spark.range(5000, 5400).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(F.lit("word "), F.repeat(F.lit("alpha beta gamma "), 30), "id").alias("text"))
    docs = junk.unionByName(real)
    assert language_id.fit(docs, max_languages=50).languages[0] == "en"
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.judge(docs, labels).count() == 1900


def test_numbers_are_no_letters(spark):
    model = language_id.LanguageModel(["en"], {("a", 0): [1.0]}, language_id.np.ones((6, 1)))
    predict = language_id.Predictor(model)
    assert [predict(t)[0] for t in ("½ ² ① Ⅷ 12", "x²", "", None, "_ !")] == ["und", "en", "und", "und", "und"]
