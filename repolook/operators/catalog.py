"""Catalog cleaning, numbering, export, reading and auditing.

A repository listing is cleaned cell by cell into printable ASCII rows of
name, description and url; the rows are numbered as classes in file order and
given a lower-case lookup key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolook.functions import encode
from repolook.functions.text import clean_cell, has_non_ascii
from repolook.operators.ordering import first_n, index_rows

CATALOG_FIELDS = ["name", "description", "url"]
LISTING_FIELDS = ["name", "description", "url", "language", "stars", "updated"]
HEADER = "name,description,url"
LOOKUP_CLASSES = 1000


def select_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    cols = df.columns
    return df.select(*[cols[i] for i in positions])


def clean_catalog(listing: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One cleaned row per listed record: no row is dropped."""
    return listing.select(order_col, *[clean_cell(F.col(c)).alias(c) for c in CATALOG_FIELDS])


def clean_catalog_first_n(listing: DataFrame, n: int = LOOKUP_CLASSES,
                          order_col: str = "row_id") -> DataFrame:
    """The first `n` records in file order, cleaned.  The limit runs before the
    cleaning, which never drops a row, so the result is the same either way."""
    return clean_catalog(first_n(listing.select(order_col, *CATALOG_FIELDS), n, [order_col]), order_col)


def build_catalog(clean: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Number cleaned rows as classes in file order and add the lower-case key."""
    return (index_rows(clean, [order_col], "class_id")
            .select(F.col("class_id").cast("int"), order_col, F.lower("name").alias("key"),
                    *CATALOG_FIELDS))


def lookup_catalog(listing: DataFrame, n: int = LOOKUP_CLASSES, order_col: str = "row_id") -> DataFrame:
    """The catalog rows with class_id below `n`: the first `n` records, cleaned and numbered.

    The result holds at most `n` rows, so numbering them in one window is bounded.
    """
    top = clean_catalog_first_n(listing, n, order_col)
    w = Window.orderBy(order_col)
    return top.select((F.row_number().over(w) - 1).cast("int").alias("class_id"), order_col,
                      F.lower("name").alias("key"), *CATALOG_FIELDS)


def csv_field(c):
    """A field as the CSV writer renders it: quoted, inner quotes doubled, only when it holds a quote."""
    return F.when(c.contains('"'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(c)


def export_catalog_lines(clean: DataFrame, order_col: str = "row_id") -> DataFrame:
    """The lines of the catalog CSV file: header as line 0, then rows in file order from 1."""
    body = (index_rows(clean, [order_col], "idx")
            .select((F.col("idx") + 1).alias("line_no"),
                    F.concat_ws(",", *[csv_field(F.col(c)) for c in CATALOG_FIELDS]).alias("line")))
    header = clean.sparkSession.createDataFrame([(0, HEADER)], "line_no long, line string")
    return header.unionByName(body)


def read_catalog_text(lines: DataFrame) -> DataFrame:
    """Rows of an exported catalog file read quote-blind: split on every comma, drop the header.

    The header is the line with the smallest line_no; empty lines give no row;
    missing fields are empty strings and fields after the third are ignored.
    """
    header_no = lines.agg(F.min("line_no")).first()[0]
    fields = F.split(F.col("line"), ",", -1)
    return (lines.filter((F.col("line_no") != F.lit(header_no)) & (F.length("line") > 0))
            .select("line_no",
                    *[F.coalesce(F.get(fields, i), F.lit("")).alias(c) for i, c in enumerate(CATALOG_FIELDS)]))


def build_catalog_from_text(rows: DataFrame) -> DataFrame:
    return (index_rows(rows, ["line_no"], "class_id")
            .select(F.col("class_id").cast("int"), "line_no", F.lower("name").alias("key"),
                    *CATALOG_FIELDS))


def quality_report(listing: DataFrame) -> DataFrame:
    """Per catalog column: cells missing, changed, emptied and holding non-ASCII text."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in CATALOG_FIELDS:
        raw = F.col(c)
        cleaned = clean_cell(raw)
        aggs += [F.count(F.when(raw.isNull(), 1)).alias(f"{c}__null"),
                 F.count(F.when(raw.isNotNull() & (cleaned != raw), 1)).alias(f"{c}__changed"),
                 F.count(F.when(cleaned == "", 1)).alias(f"{c}__empty"),
                 F.count(F.when(raw.isNotNull() & has_non_ascii(raw), 1)).alias(f"{c}__non_ascii")]
    wide = listing.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows"),
                 F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__changed").alias("n_changed"),
                 F.col(f"{c}__empty").alias("n_empty"), F.col(f"{c}__non_ascii").alias("n_non_ascii"))
        for c in CATALOG_FIELDS]))
    return wide.select(rows.alias("r")).select("r.*")


def key_collisions(catalog: DataFrame) -> DataFrame:
    """Encoded forms (20 characters) shared by two or more classes."""
    return (catalog.groupBy(encode.encoded_form(F.col("key")).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("n_classes"),
                 F.countDistinct("key").alias("n_keys"),
                 F.sort_array(F.collect_list("class_id")).alias("class_ids"))
            .filter(F.col("n_classes") >= 2))


def duplicate_records(listing: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Groups of records equal in every listed field (nulls equal), apart from position.

    A 64-bit hash of the fields is shuffled first, so long descriptions move only
    for the few records whose hash repeats; those are then grouped exactly.
    """
    h = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in LISTING_FIELDS],
                   *[F.col(c).isNull() for c in LISTING_FIELDS])
    hashed = listing.select(order_col, *LISTING_FIELDS, h.alias("_h"))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= 2).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy("_h", *LISTING_FIELDS)
            .agg(F.min(order_col).alias("first_row_id"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_list(order_col)).alias("row_ids"))
            .filter(F.col("n_rows") >= 2)
            .select("first_row_id", "n_rows", "row_ids"))


def encode_codes(catalog: DataFrame) -> DataFrame:
    return catalog.select("class_id", encode.codes(F.col("key")).alias("codes"))


def encode_bits(catalog: DataFrame) -> DataFrame:
    return catalog.select("class_id", encode.bits(F.col("key")).alias("bits"))


def refresh_catalog(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """The served catalog brought up to date, every class keeping its number.

    Rows are matched by key; where the fresh catalog repeats a key, its lowest class stands for it.  `status` is
    'kept' or 'changed' for served classes that are still listed, 'removed' for those that are not, and 'added' for
    new keys, which take the numbers after the highest served one in their fresh order.
    """
    fields = F.struct(*CATALOG_FIELDS)
    first = (fresh.groupBy("key").agg(F.min_by(F.struct("class_id", *CATALOG_FIELDS), "class_id").alias("new"))
             .select("key", "new.class_id", F.struct(*[F.col(f"new.{c}") for c in CATALOG_FIELDS]).alias("new")))
    old = served.select("class_id", "key", fields.alias("old")).join(first.select("key", "new"), "key", "left")
    status = F.when(F.col("new").isNull(), "removed").when(F.col("new").eqNullSafe(F.col("old")), "kept").otherwise("changed")
    old = old.select("class_id", "key", F.coalesce("new", "old").alias("row"), status.alias("status"))
    highest = served.agg(F.max("class_id")).first()[0]
    added = index_rows(first.join(served.select("key").distinct(), "key", "left_anti"), ["class_id"], "place")
    added = added.select((F.col("place") + F.lit(0 if highest is None else highest + 1)).cast("int").alias("class_id"), "key",
                         F.col("new").alias("row"), F.lit("added").alias("status"))
    return old.unionByName(added).select("class_id", "key", *[F.col(f"row.{c}") for c in CATALOG_FIELDS], "status")
