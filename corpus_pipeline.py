"""From raw documents to packed training sequences, stage by stage.

Each stage takes `(spark, docs, sf_dir)`.  All but the last return the columns of
`docs`, for the documents they keep; the last returns the packed pieces.  `run` writes every
stage as Parquet under `spark.checkpoint.dir` and reads it back for the next.

Documents are told apart by `doc_id`: one without it is dropped by the quality stage, and of documents
with the same one, all stay if any is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm import language_id, near_duplicates, packing, quality_rules
from repolook.llm.common import read, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language, which are those without a letter.

    A corpus without language labels teaches no language; all its texts with letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.predict(model, spark, F.col("text"))["lang"] != language_id.UNKNOWN)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a proven cutoff."""
    verdicts = quality_rules.judge(docs, read(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.packed_rows(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
