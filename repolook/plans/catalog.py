"""Plans over the repository listing and exported catalog text files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from repolook.operators import catalog as cat
from repolook.session import work_path
from repolook.sources.files import read_listing_csv
from repolook.sources.request_log import folder_key
from repolook.sources.tables import read_table
from repolook.sources.versions import newest_version, save_version


def listing(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "repo_listing")


def catalog_rows(spark, tables_dir):
    """All cleaned listing rows, numbered as classes in file order."""
    return cat.build_catalog(cat.clean_catalog(listing(spark, tables_dir)))


def catalog_keys(spark, tables_dir):
    """The lower-case key of every cleaned listing row, not numbered."""
    return cat.clean_catalog(listing(spark, tables_dir)).select(F.lower("name").alias("key"))


def lookup_catalog_rows(spark, tables_dir, n: int = cat.LOOKUP_CLASSES):
    """The classes below `n`: the catalog the trained lookup answers from."""
    return cat.lookup_catalog(listing(spark, tables_dir), n)


def clean_catalog(spark, tables_dir):
    return cat.clean_catalog(listing(spark, tables_dir))


def clean_catalog_first_n(spark, tables_dir):
    return cat.clean_catalog_first_n(listing(spark, tables_dir))


def build_catalog(spark, tables_dir):
    return catalog_rows(spark, tables_dir)


def export_catalog_csv(spark, tables_dir):
    return cat.export_catalog_lines(clean_catalog(spark, tables_dir))


def read_catalog_text(spark, tables_dir):
    return cat.read_catalog_text(read_table(spark, tables_dir, "catalog_lines"))


def build_catalog_from_text(spark, tables_dir):
    return cat.build_catalog_from_text(read_catalog_text(spark, tables_dir))


def catalog_quality_report(spark, tables_dir):
    return cat.quality_report(listing(spark, tables_dir))


def catalog_key_collisions(spark, tables_dir):
    return cat.key_collisions(catalog_rows(spark, tables_dir))


def catalog_duplicate_records(spark, tables_dir):
    return cat.duplicate_records(listing(spark, tables_dir))


def encode_catalog_codes(spark, tables_dir):
    return cat.encode_codes(catalog_rows(spark, tables_dir))


def encode_catalog_bits(spark, tables_dir):
    return cat.encode_bits(catalog_rows(spark, tables_dir))


def served_catalog(spark, tables_dir, versions: str):
    """The newest catalog below `versions`, or the exported one if there is none."""
    newest = newest_version(spark, versions)
    return spark.read.parquet(newest) if newest else build_catalog_from_text(spark, tables_dir)


def refreshed(spark, tables_dir, versions: str):
    """Refresh the served catalog and save the result below `versions`."""
    served = served_catalog(spark, tables_dir, versions)
    path = save_version(cat.refresh_catalog(served, catalog_rows(spark, tables_dir)), versions)
    return spark.read.parquet(path)


def refresh_catalog(spark, tables_dir):
    """The exported catalog brought up to date with the listing, saved as a version of its own."""
    return refreshed(spark, tables_dir, work_path(spark, "catalogs", f"{folder_key(tables_dir)}-{uuid.uuid4().hex}"))


def cleaned_files(spark, folder: str):
    """The records of the listing's CSV files in `folder`, cleaned and numbered in the order of files and lines."""
    return cat.clean_catalog(read_listing_csv(spark, folder)).withColumnRenamed("row_id", "record_no")
