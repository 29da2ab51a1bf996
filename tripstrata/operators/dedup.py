"""Remove, count and restore duplicate rows.

Deduplication uses aggregation rather than window ranking. Partial aggregation collapses duplicates
before the shuffle, so a heavily skewed row or key costs no more than any other.
Nulls compare equal to each other, as do NaNs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_identifiers, quote_identifier
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.screening import BloomFilter
from tripstrata.session import grouping_keys

COPY_COUNT_COLUMN = "_copies"

# Maximum number of copies of a row that a task generates from one chunk.
_COPIES_PER_CHUNK = 100_000


def _aggregate_duplicates(
    rows: DataFrame, ignore: Collection[str], **metrics: Column
) -> DataFrame:
    ignored_cols = [name for name in rows.columns if name in ignore]
    group_cols = quote_identifiers(name for name in rows.columns if name not in ignore)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    output_cols = quote_identifiers(rows.columns)
    if len(ignored_cols) == 1:
        # Avoiding a struct lets Spark use hash aggregation instead of sort aggregation.
        agg_exprs.append(
            F.min(quote_identifier(ignored_cols[0])).alias(ignored_cols[0])
        )
    elif ignored_cols:
        agg_exprs.append(
            F.min(F.struct(*quote_identifiers(ignored_cols))).alias("_kept")
        )
        output_cols = [
            column if column in group_cols else f"_kept.{column}"
            for column in output_cols
        ]
    if not agg_exprs:
        return rows.distinct()
    return rows.groupBy(*group_cols).agg(*agg_exprs).selectExpr(*output_cols, *metrics)


def deduplicate(rows: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Remove duplicate rows.

    Columns in `ignore`, such as lineage columns, are excluded from the comparison. Their values come
    from the duplicate that sorts first by those columns.
    """
    return _aggregate_duplicates(rows, ignore)


def deduplicate_with_counts(rows: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Remove duplicates like `deduplicate`, adding each row's occurrence count as `_copies`."""
    return _aggregate_duplicates(rows, ignore, **{COPY_COUNT_COLUMN: F.count("*")})


def split_unique_rows(
    rows: DataFrame, hash_cols: Sequence[str], existing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those guaranteed unique on `hash_cols` and possible duplicates.

    Uniqueness is checked across both `rows` and `existing_df`. Only a hash of these columns is shuffled.
    """
    row_hash = F.xxhash64(F.lit(0), *quote_identifiers(hash_cols))
    hashes_df = union_by_name(
        df.select(row_hash.alias("hash"))
        for df in (rows, existing_df)
        if df is not None
    )
    with grouping_keys(hashes_df.sparkSession):
        duplicate_filter = BloomFilter(
            hashes_df.groupBy("hash").count().filter("count > 1").select("hash")
        )
    return duplicate_filter.split(rows, row_hash)


def split_and_count_duplicates(
    rows: DataFrame, hash_cols: Sequence[str], ignore: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `deduplicate_with_counts` in two parts: unique rows that skip the shuffle, and the rest.

    A first pass shuffles only a hash of `hash_cols`. A row with a unique hash has no duplicates, and all
    other rows are compared in full, so the choice of columns affects performance but not the result.
    """
    unique_df, candidates_df = split_unique_rows(
        rows, [name for name in hash_cols if name not in ignore]
    )
    return unique_df.withColumn(
        COPY_COUNT_COLUMN, F.lit(1).cast("bigint")
    ), deduplicate_with_counts(candidates_df, ignore)


def restore_duplicates(counted_df: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, reversing `deduplicate_with_counts`. Large counts are split across tasks."""
    chunk_size = _COPIES_PER_CHUNK
    chunks_df = counted_df.filter(f"{COPY_COUNT_COLUMN} > 0").selectExpr(
        "*", f"explode(sequence(0L, {COPY_COUNT_COLUMN} - 1, {chunk_size}L)) AS _from"
    )
    repartitioned_df = chunks_df.repartition(
        int(counted_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    exploded_df = repartitioned_df.selectExpr(
        "*",
        f"explode(sequence(1L, least({chunk_size}L, {COPY_COUNT_COLUMN} - _from))) AS _copy",
    )
    return exploded_df.drop(COPY_COUNT_COLUMN, "_from", "_copy")


def get_new_rows(
    rows: DataFrame, existing_df: DataFrame | None, ignore: Collection[str] = ()
) -> DataFrame:
    """Return the distinct rows not in `existing_df`, using one shuffle to both deduplicate and compare."""
    if existing_df is None:
        return deduplicate(rows, ignore)
    columns = quote_identifiers(rows.columns)
    tagged_df = rows.selectExpr("true AS _new", *columns).union(
        existing_df.selectExpr("false AS _new", *columns)
    )
    return deduplicate(tagged_df, ["_new", *ignore]).filter("_new").drop("_new")


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`. Nulls sort first."""
    value_cols = quote_identifiers(name for name in rows.columns if name not in key)
    latest_df = rows.groupBy(*quote_identifiers(key)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_kept")
    )
    return latest_df.selectExpr(
        *[
            f"_kept.{name}" if name in value_cols else name
            for name in quote_identifiers(rows.columns)
        ]
    )
