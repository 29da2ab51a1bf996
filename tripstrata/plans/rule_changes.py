"""Apply new cleaning rules without re-reading the source.

Silver accounts for every raw row: clean trips store their copy count, and `trips_set_aside` holds rows that
are in neither the clean nor the rejected table. Applying new rules to these gives the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.dedup import COPY_COUNT_COLUMN, restore_duplicates
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.rules import REASON_COLUMN, Rule, filter_valid, passes_rules
from tripstrata.plans.gold import marts_following
from tripstrata.plans.silver import finish_rewrite, rewrite_silver
from tripstrata.plans.trip_tables import TripTables
from tripstrata.sources.landing import LINEAGE_COLUMNS
from tripstrata.sources.scratch import stage
from tripstrata.trips.cleaning import IS_DUPLICATE, SilverRows, split_trips


def reapply_rules(
    tables: TripTables, rules: Sequence[Rule], ignore: Collection[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Apply new rules to the existing silver tables and marts, and return the distinct reclassified rows.

    `moved_to` is 'clean', 'rejected' or 'undecided'; rows where only the reason changed are excluded. The clean
    table is not deduplicated again, and only its partitions that gain or lose rows are rewritten. After a failure,
    the next call completes the pending rewrite first and does not return the rows that rewrite moved.
    """
    finish_rewrite(tables)
    set_aside_df = tables.set_aside.read()
    duplicates_df = set_aside_df.filter(IS_DUPLICATE)
    invalid_df = union_by_name(
        [
            tables.rejected.read().drop(REASON_COLUMN),
            set_aside_df.filter(f"NOT {IS_DUPLICATE}").drop(
                IS_DUPLICATE, COPY_COUNT_COLUMN
            ),
        ]
    )

    status = (
        F.when(passes_rules(rules), "clean")
        .when(~passes_rules(rules), "rejected")
        .otherwise("undecided")
    )
    reclassified_df = union_by_name(
        [
            tables.clean.read().filter(status != "clean"),
            split_trips(invalid_df, rules, ignore).clean,
        ]
    )
    moved_df = stage(reclassified_df.withColumn("moved_to", status))
    added_df, removed_df = (
        moved_df.filter(f"moved_to {op} 'clean'").drop("moved_to") for op in ("=", "<>")
    )

    restored_df = restore_duplicates(
        union_by_name(
            [removed_df, duplicates_df.filter(status != "clean").drop(IS_DUPLICATE)]
        )
    )
    revalidated_rows = split_trips(union_by_name([invalid_df, restored_df]), rules)
    partitions = tables.clean.layout.partitions_of(moved_df)
    silver_rows = SilverRows(
        union_by_name(
            [filter_valid(tables.clean.read_partitions(partitions), rules), added_df]
        ),
        revalidated_rows.rejected,
        union_by_name([revalidated_rows.set_aside, filter_valid(duplicates_df, rules)]),
    )
    with marts_following(tables, removed_df, added_df):
        rewrite_silver(tables, silver_rows, partitions)
    return moved_df.drop(COPY_COUNT_COLUMN)
