"""Helpers for selecting, filtering and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import stage


def select_id_and_text(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `doc_id` cast to long, `text` with nulls replaced by empty strings, and any `extra_columns`."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized DataFrame `exclusions` on `doc_id` and `text_hash`."""
    excluded_keys = broadcast_if_small(
        exclusions.select(F.struct("doc_id", "text_hash").alias("name"))
    )
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )
    return docs.join(excluded_keys, doc_key == excluded_keys["name"], "left_anti")


def deduplicate_documents(docs: DataFrame, content: Column) -> DataFrame:
    """Keep one row per combination of `doc_id` and `content`. Only rows with duplicate ids are shuffled."""
    duplicate_ids = stage(
        docs.groupBy(F.col("doc_id").alias("shared_id"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    has_duplicate_id = docs["doc_id"].eqNullSafe(duplicate_ids["shared_id"])
    row = F.struct(*quote_identifiers(docs.columns))
    deduplicated = (
        docs.join(duplicate_ids, has_duplicate_id, "left_semi")
        .groupBy("doc_id", content.alias("content"))
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return docs.join(duplicate_ids, has_duplicate_id, "left_anti").union(
        deduplicated.select("row.*")
    )
