"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame operations.

The index consists of two Parquet tables in a shared folder:

    directory  one row per `slot` (the leading bits of a key), mapping it to a `bucket`
    buckets    one row per distinct text, sorted by bucket and key; texts with the same key form a collision chain

A bucket's id is the first key in its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.documents import (
    deduplicate_documents,
    select_id_and_text,
    text_hash,
    exclude_documents,
)
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import scratch_path, stage


def _normalise_whitespace() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space. The pattern skips existing single spaces."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _digest_to_key(digest: Column, key_bits: int) -> Column:
    return F.shiftright(
        F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long"), 60 - key_bits
    )


def _build_hash_directory(
    keys: DataFrame, key_bits: int, capacity: int
) -> tuple[DataFrame, int]:
    """Build the directory for a set of distinct keys and return it with its global depth.

    Starting at the minimum feasible depth, the directory doubles until no slot exceeds `capacity`. Only
    overflowing buckets are split, so several slots may point to the same bucket.
    """
    depth = (max(keys.count() - 1, 0) // capacity).bit_length()
    while True:
        slot_counts = stage(
            keys.groupBy(F.shiftright("key", key_bits - depth).alias("slot")).count()
        )
        if slot_counts.filter(F.col("count") > capacity).isEmpty():
            break
        depth += 1
    slots = (
        keys.sparkSession.range(1 << depth)
        .toDF("slot")
        .join(slot_counts, "slot", "left")
        .fillna(0)
    )
    ancestors = slots.selectExpr(
        "*", f"explode(sequence(0, {depth})) AS local_depth"
    ).selectExpr(
        "*",
        f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth) AS bucket",
    )
    candidate_buckets = ancestors.groupBy("bucket", "local_depth").agg(
        F.sum("count").alias("n_keys")
    )
    candidate_buckets = candidate_buckets.filter(F.col("n_keys") <= capacity)
    bucket_slots = candidate_buckets.selectExpr(
        "*", f"shiftright(bucket, {key_bits - depth}) AS first"
    ).selectExpr(
        "*",
        f"explode(sequence(first, first + shiftleft(1L, {depth} - local_depth) - 1)) AS slot",
    )
    min_depth_bucket = F.min(F.struct("local_depth", "bucket", "n_keys")).alias("owner")
    return (
        bucket_slots.groupBy("slot").agg(min_depth_bucket).select("slot", "owner.*"),
        depth,
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_candidate_texts(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the normalised texts of rows that share a hash key. Rows with a unique key cannot be duplicates."""
    doc_key = F.struct("doc_id", "text_hash")
    candidate_keys = stage(
        entries.filter("rows > 1")
        .select(doc_key.alias("name"), "key", "bucket", "rows")
        .distinct()
    )
    candidates = texts.join(
        broadcast_if_small(candidate_keys), doc_key == F.col("name")
    )
    return candidates.select(
        "doc_id",
        "text_hash",
        "key",
        "bucket",
        "rows",
        _normalise_whitespace().alias("text"),
    )


def _build_buckets(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per distinct text, partitioned by bucket. Duplicates are merged before the shuffle."""
    singletons = entries.filter("rows = 1")
    singletons = singletons.selectExpr(
        "bucket", "key", "text_sha256", "doc_id AS keep_id", "rows AS group_size"
    )
    merged = candidates.groupBy("bucket", "key", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    texts = stage(merged.withColumn("text_sha256", F.sha2("text", 256))).unionByName(
        singletons, allowMissingColumns=True
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    return texts.repartitionByRange("bucket").withColumn(
        "link", F.row_number().over(chain_window) - 1
    )


def _salt_count(row_count: Column) -> Column:
    """Return the number of salts for a key. The square root balances replication against rows per task."""
    return F.ceil(F.sqrt(row_count) / 4)


def _probe_chains(candidates: DataFrame, buckets: DataFrame) -> DataFrame:
    """Match each candidate to its chain entry by comparing bytes. The join is salted to spread hot keys over tasks."""
    rows_per_key = F.sum("group_size").over(Window.partitionBy("key"))
    chains = buckets.filter("text IS NOT NULL").withColumn(
        "salts", _salt_count(rows_per_key)
    )
    chains = chains.selectExpr(
        "*", "explode(sequence(0L, salts - 1)) AS salt"
    ).withColumnRenamed("text", "stored")
    salt = F.pmod(F.xxhash64("doc_id", "text_hash"), _salt_count(F.col("rows")))
    return (
        candidates.withColumn("salt", salt)
        .join(chains, ["bucket", "key", "salt"])
        .filter("text = stored")
    )


def find_exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    bucket_capacity: int = 4096,
    key_bits: int = 60,
) -> DataFrame:
    """Group `docs` (doc_id, text) whose texts are identical after collapsing whitespace to single spaces.

    Returns `doc_id`, `keep_id` (the smallest id in the group), `group_size`, `kept`, `text_sha256` (of the
    normalised text) and `text_hash` for every input row. A key is the first `key_bits` bits of the SHA-256, and
    a bucket holds at most `bucket_capacity` keys. Rows that share a key are compared byte by byte, so neither
    setting changes the result. The index is written to `index_folder`, by default in the checkpoint folder.

    Null text is treated as empty, and texts are never truncated. A row with a null id is kept only if all ids
    in its group are null. Identical rows each count towards `group_size` and get the same result. Empty input
    produces empty output.
    """
    if not 1 <= key_bits <= 60 or bucket_capacity < 1:
        raise ValueError(
            "key_bits must be from 1 to 60, and bucket_capacity at least 1"
        )
    folder = index_folder or scratch_path(docs.sparkSession, "hash-index")
    texts = select_id_and_text(docs, text_hash().alias("text_hash"))
    hashed = stage(
        texts.select(
            "doc_id",
            "text_hash",
            F.sha2(_normalise_whitespace(), 256).alias("text_sha256"),
        )
    )
    hashed = hashed.withColumn("key", _digest_to_key(F.col("text_sha256"), key_bits))
    key_counts = stage(hashed.groupBy("key").agg(F.count("*").alias("rows")))

    directory, depth = _build_hash_directory(key_counts, key_bits, bucket_capacity)
    directory = broadcast_if_small(
        _materialize(directory, f"{folder}/directory").select("slot", "bucket")
    )
    key_buckets = key_counts.join(
        directory, F.shiftright("key", key_bits - depth) == F.col("slot")
    ).drop("slot")
    entries = stage(hashed.join(key_buckets, "key"))

    candidates = stage(_get_candidate_texts(texts, entries))
    buckets = _materialize(_build_buckets(entries, candidates), f"{folder}/buckets")
    singletons = entries.filter("rows = 1").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.col("rows")}
    )
    output_exprs = [
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "text_hash",
    ]
    return singletons.selectExpr(*output_exprs).union(
        _probe_chains(candidates, buckets).selectExpr(*output_exprs)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row from each group found by `find_exact_duplicates`, preserving all columns."""
    duplicates = stage(find_exact_duplicates(docs).filter("NOT kept"))
    return deduplicate_documents(
        exclude_documents(docs, duplicates), _normalise_whitespace()
    )
