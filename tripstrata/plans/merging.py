"""Key-based table merges that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripstrata.operators.dedup import get_latest_per_key
from tripstrata.operators.frames import conform_to_schema, union_by_name
from tripstrata.operators.merge import RowSelector, listed, filter_newer_updates
from tripstrata.sources.scratch import staged
from tripstrata.sources.snapshots import Load, SnapshotTable
from tripstrata.sources.tables import Table


def _plan_partition_rewrite(
    table: SnapshotTable,
    stale: RowSelector,
    stale_df: DataFrame,
    replacements_df: DataFrame,
) -> tuple[DataFrame, set[str]]:
    """Return the affected partitions' new contents and names. `stale_df` identifies the partitions with stale rows."""
    partitions = table.layout.partitions_of(union_by_name([stale_df, replacements_df]))
    retained_df = stale.others(table.read_partitions(partitions))
    return (
        retained_df.union(conform_to_schema(replacements_df, retained_df.schema)),
        partitions,
    )


def replace_rows(
    table: Table,
    stale: RowSelector,
    replacements_df: DataFrame,
    stale_df: DataFrame | None = None,
    gathered: Sequence[DataFrame] = (),
) -> None:
    """Delete the stale rows from all partitions and insert the replacements.

    Pass `stale_df` if the stale rows have already been looked up, and `gathered` for any additional
    replacements already clustered by partition. Retained rows are also already clustered, so they are copied
    without a shuffle. Only those in small files are repartitioned, to keep small files from accumulating.
    """
    stale_df = stale.chosen(table.read()) if stale_df is None else stale_df
    partitions = table.layout.partitions_of(
        union_by_name([stale_df, replacements_df, *gathered])
    )
    if not partitions:
        return
    if table.layout.rebalance:
        large_files_df, small_files_df = table.read_by_file_size(partitions)
        retained_df, *shuffled_dfs = (
            stale.others_apart(large_files_df)
            if stale.others_apart
            else [stale.others(large_files_df)]
        )
        dfs_to_cluster = [*shuffled_dfs, stale.others(small_files_df), replacements_df]
    else:
        retained_df, dfs_to_cluster = stale.others(table.read_partitions(partitions)), [
            replacements_df
        ]
    clustered_df = union_by_name(
        [retained_df, *(conform_to_schema(df, retained_df.schema) for df in gathered)]
    )
    unclustered_df = union_by_name(
        conform_to_schema(df, retained_df.schema) for df in dfs_to_cluster
    )
    non_empty_partitions = table.layout.partitions_of(
        union_by_name([clustered_df, unclustered_df])
    )
    table.prearranged().replace_partitions(
        union_by_name([clustered_df, table.layout.arrange(unclustered_df)]),
        partitions,
        non_empty_partitions,
    )


def merge_updates(
    table: SnapshotTable,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    load: Load | None = None,
) -> None:
    """Upsert the latest update per key by `order_by`, creating a table version with one row per updated key.

    If the table stores the `order_by` columns, updates are also compared with existing rows, so a late-arriving
    older update is ignored and triggers no rewrite. A `load` that has already been applied is skipped.

    A single scan finds the ordering values and partitions of the existing rows. It reads only the updated key
    ranges and, within files, skips data outside the min and max key. The merge does not shuffle unchanged
    rows unless there are too many updated keys to broadcast.
    """
    table.create_if_missing(updates_df.schema)
    if load and table.has_applied(load):
        return
    with staged(get_latest_per_key(updates_df, key_columns, order_by)) as latest_df:
        keys_df = latest_df.select(*key_columns)
        updated_selector = listed(keys_df)
        candidate_partitions = table.layout.could_hold(keys_df, table.partitions())
        matched_df = updated_selector.chosen(
            table.read_partitions(candidate_partitions)
        )
        if not candidate_partitions or not set(order_by) <= set(matched_df.columns):
            table.replace_partitions(
                *_plan_partition_rewrite(
                    table, updated_selector, matched_df, latest_df
                ),
                load,
            )
            return
        with (
            staged(
                matched_df.select(
                    *dict.fromkeys([*key_columns, *order_by, *table.layout.inputs])
                ).distinct()
            ) as existing_df,
            staged(
                filter_newer_updates(
                    latest_df,
                    existing_df.dropna("all", subset=list(order_by)),
                    key_columns,
                    order_by,
                )
            ) as newer_df,
        ):
            stale = listed(newer_df.select(*key_columns))
            table.replace_partitions(
                *_plan_partition_rewrite(
                    table, stale, stale.chosen(existing_df), newer_df
                ),
                load,
            )


def merge_into_partitions(
    table: SnapshotTable,
    new_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    load: Load,
) -> bool:
    """Merge new rows with existing rows in the same partitions, once per load. Return whether the load was new.

    `combine` receives the union of existing and new rows. It must not move a row to another partition.
    """
    table.create_if_missing(new_df.schema)
    if table.has_applied(load):
        return False
    partitions = table.layout.partitions_of(new_df) if table.layout.columns else {""}
    table.replace_partitions(
        combine(table.read_partitions(partitions).unionByName(new_df)), partitions, load
    )
    return True


def refresh_derived(
    target: SnapshotTable,
    source: SnapshotTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the `target` partitions whose corresponding `source` partitions changed since the last refresh.

    Unlike an additive update, recomputing can also lower a maximum or a distinct count when a row is deleted.
    """
    load = Load(source.name, source.version())
    if target.has_applied(load):
        return
    changed_partitions = source.changed_since(target.applied().get(source.name, 0))
    derived_df = transform(source.read_partitions(changed_partitions))
    target.create_if_missing(derived_df.schema)
    target.replace_partitions(derived_df, changed_partitions, load)
