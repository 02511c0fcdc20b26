"""CSV and text files: the listing as the cleaner reads it, and the catalog file it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_TEXT_COLUMNS = ["name", "description", "url", "language", "stars", "updated"]


def read_listing_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A repository listing CSV with a header, every cell as text, plus its file position.

    Cells keep their text exactly (no type inference); an empty cell reads as
    missing, quoted or not, and the cleaner turns it into 'nan'.  Line breaks in quoted cells do
    not split a record, at the cost of reading each file in one task; without `multi_line` large files are
    split, and each line must be one record.
    The position `row_id` orders rows by file name, then by their place in the file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_TEXT_COLUMNS])
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("multiLine", multi_line).option("recursiveFileLookup", True).csv(path))
    df = df.select(*[F.nullif(c, F.lit("")).alias(c) for c in LISTING_TEXT_COLUMNS], "_metadata")
    # Spark reads files in any order, but the rows of one split in theirs: `_read` grows inside a split.
    df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_read"))
    splits = df.groupBy("_file", "_start").agg(F.min("_read").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (df.join(splits, ["_file", "_start"])
            .withColumn("row_id", F.col("_before") + F.col("_read") - F.col("_first"))
            .select("row_id", *LISTING_TEXT_COLUMNS))


def write_csv(df: DataFrame, path: str, order_by: str | None = None, columns: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write CSV with a header and no index column: quotes doubled, empty fields bare.

    With `order_by`, part files follow that column's order (a range-partitioned
    sort), and `columns` picks what is written.
    """
    out = df.orderBy(order_by) if order_by else df
    if columns:
        out = out.select(*columns)
    (out.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").csv(path))


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A delimited text file read quote-blind: split at every separator, header dropped."""
    df = (spark.read.option("header", True).option("sep", sep).option("quote", "")
          .option("escape", "").csv(path))
    return df.fillna("")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
