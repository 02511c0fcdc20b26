"""Names that clients ask for and the catalog lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolook.functions.text import clean_cell


def catalog_gaps(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per asked name that equals no catalog key: its requests, its clients, and the first and last arrival.

    A request's text is cleaned as the catalog's cells are, so case, commas, blanks and characters that
    are not printable do not matter; texts that are then empty are left out.  Requests are summed per
    name and client before they meet the catalog, so a popular name moves once for each client and task.
    """
    name = F.lower(clean_cell(F.col("text")))
    asked = (requests.select(name.alias("name"), "broker_id", "client_id", "recv_at").where(F.length("name") > 0)
             .groupBy("name", "broker_id", "client_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min("recv_at").alias("first"), F.max("recv_at").alias("last"))
             .groupBy("name").agg(F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_clients"),
                                  F.min("first").alias("first_recv_at"), F.max("last").alias("last_recv_at")))
    return asked.join(catalog.select(F.col("key").alias("name")).distinct(), "name", "left_anti")


EDITS = 2


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part `i` of a text cut into EDITS + 1 nearly equal parts, the longer ones last."""
    parts = EDITS + 1
    base, longer_from = F.floor(length / parts).cast("int"), F.lit(parts) - length % parts
    return base * i + F.greatest(F.lit(i) - longer_from, F.lit(0)), base + (F.lit(i) >= longer_from).cast("int")


def nearest_keys(names: DataFrame, keys: DataFrame) -> DataFrame:
    """Per name, the catalog keys with the fewest typing errors, if that is one or two: `distance`, the first `key`, `n_keys`.

    A key is cut into three parts.  With two errors at most, one part is whole in the name, moved by no
    more than the errors before and after it allow.  So names and keys meet on equal parts,
    and only such pairs are compared in full.
    """
    def part(text: str, length: Column, i: int, at: Column, size: Column) -> Column:
        return F.xxhash64(length, F.lit(i), F.substring(text, at + 1, size))

    length = F.length("key")
    parts = [part("key", length, i, *_segment(length, i)) for i in range(EDITS + 1)]
    by_part = keys.where(length > 0).select("key").distinct().select("key", F.explode(F.array(*parts)).alias("part"))
    own, found = F.length("name"), []
    for longer in range(-EDITS, EDITS + 1):
        of_key = own - longer
        for i in range(EDITS + 1):
            start, size = _segment(of_key, i)
            for move in range(max(-i, longer - EDITS + i), min(i, longer + EDITS - i) + 1):
                at = start + move
                found.append(F.when((of_key > 0) & (at >= 0) & (at + size <= own),
                                    part("name", of_key, i, at, size)))
    asked = names.select("name", F.explode(F.array_distinct(F.array_compact(F.array(*found)))).alias("part"))
    near = (asked.join(by_part, "part").select("name", "key").distinct()
            .withColumn("distance", F.levenshtein("name", "key", EDITS)).where("distance > 0")
            .groupBy("name", "distance").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n_keys"))
            .groupBy("name").agg(F.min(F.struct("distance", "key", "n_keys")).alias("best")))
    return near.select("name", "best.*")


def misspelt_names(gaps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every name the catalog lacks, with the entry that was probably meant; without one, the catalog truly lacks it."""
    return (gaps.select("name", "n_requests").join(nearest_keys(gaps, catalog), "name", "left")
            .select("name", "n_requests", "distance", "key", F.coalesce("n_keys", F.lit(0)).alias("n_keys")))
