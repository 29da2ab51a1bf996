"""Row count reconciliation for data cleaning.

Each raw row falls into exactly one category: clean, rejected by a rule, a duplicate of a clean row,
or undecided because of a null. The functions here build on `dedup.deduplicate_with_counts`, so a
single shuffle is enough to distinguish all four.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import percent, sum_if, sum_or_zero
from tripstrata.operators.dedup import COPY_COUNT_COLUMN, restore_duplicates
from tripstrata.operators.frames import aggregate_to_rows
from tripstrata.operators.rules import (
    REASON_COLUMN,
    Rule,
    first_violated_rule,
    passes_rules,
)


def reconcile(
    counted_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return `raw_rows` and the four category counts that sum to it, overall or per group."""
    is_valid = F.col("_valid")
    copy_count = F.col(COPY_COUNT_COLUMN)
    return (
        counted_df.withColumn("_valid", passes_rules(rules))
        .groupBy(*by)
        .agg(
            sum_or_zero(copy_count).alias("raw_rows"),
            F.count_if(is_valid).alias("clean_rows"),
            sum_if(~is_valid, copy_count).alias("rejected_rows"),
            sum_if(is_valid, copy_count - 1).alias("duplicate_rows"),
            sum_if(is_valid.isNull(), copy_count).alias("null_dropped_rows"),
        )
    )


def with_retention(counts_df: DataFrame) -> DataFrame:
    """Add `retained_pct` to the output of `reconcile`: the percentage of raw rows that are clean, to two decimals."""
    return counts_df.withColumn(
        "retained_pct", F.round(percent(F.col("clean_rows"), F.col("raw_rows")), 2)
    )


def count_rejection_reasons(rejected_df: DataFrame) -> DataFrame:
    """Return the `count` of quarantined rows per rejection reason, in descending order."""
    return (
        rejected_df.groupBy(REASON_COLUMN)
        .count()
        .orderBy(F.desc("count"), REASON_COLUMN)
    )


def compare_rule_versions(
    counted_df: DataFrame, rule_versions: Sequence[Sequence[Rule]]
) -> DataFrame:
    """Report the rows retained by each rule set version (numbered from 1) and the decrease from the previous one."""
    version_metrics = []
    previous_count = F.lit(None).cast("bigint")
    for version, rules in enumerate(rule_versions, start=1):
        retained_count = F.count_if(passes_rules(rules))
        version_metrics.append(
            {
                "version": F.lit(version),
                "retained_rows": retained_count,
                "retained_pct": percent(retained_count, F.sum(COPY_COUNT_COLUMN)),
                "newly_dropped": previous_count - retained_count,
            }
        )
        previous_count = retained_count
    return aggregate_to_rows(counted_df, version_metrics)


def get_dropped_rows(counted_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every dropped row with its reason: the first violated rule, 'duplicate' or 'undecided'."""
    is_valid = passes_rules(rules)
    return restore_duplicates(
        counted_df.withColumns(
            {
                REASON_COLUMN: F.when(is_valid, "duplicate").otherwise(
                    F.coalesce(first_violated_rule(rules), F.lit("undecided"))
                ),
                COPY_COUNT_COLUMN: F.col(COPY_COUNT_COLUMN)
                - F.when(is_valid, 1).otherwise(0),
            }
        )
    )
