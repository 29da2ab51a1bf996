"""Tests for file landing and the guarantees of each table type."""

from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import create_df
from tripstrata.operators.validation import ValidationError
from tripstrata.plans.merging import (
    merge_into_partitions,
    merge_updates,
    refresh_derived,
)
from tripstrata.sources import catalog, files, landing
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.layout import NULL_PARTITION, Layout
from tripstrata.sources.scratch import scratch_path, stage, staged
from tripstrata.sources.snapshots import Load
from tripstrata.sources.tables import SchemaMismatch
from tripstrata.trips.zones import read_zone_lookup

BY_DAY = Layout(("day",))
SCHEMA = "day int, id int"


def test_relanding_overwrites_files_and_lineage_records_source_file(spark, lake):
    landing_dir = lake.landing("things")
    loaded_at = datetime(2024, 5, 1, tzinfo=UTC)
    landing.land_deliveries(
        create_df(spark, SCHEMA, [(9, 9)]), landing_dir, F.col("day")
    )
    assert landing.land_deliveries(
        create_df(spark, SCHEMA, [(1, 1), (2, 2)]), landing_dir, F.col("day")
    ) == ["1", "2"]
    landing.land_delivery(create_df(spark, SCHEMA, [(2, 3)]), landing_dir, 2)
    rows = to_sorted_rows(
        landing.add_lineage(landing.read_landed(spark, landing_dir), "label", loaded_at)
    )
    assert [row[:2] for row in rows] == [(1, 1), (2, 3)]
    for day, _, source_file, *rest in rows:
        assert source_file.startswith(f"{landing_dir}/delivery={day}/")
        assert rest == [datetime(2024, 5, 1), "label"]


def test_zone_names_round_trip_through_csv(spark, lake):
    names = [
        'a, "b"',
        "back\\slash\\",
        '\\"',
        '"',
        '""',
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        " padded ",
        " ",
    ]
    names += [
        "\n",
        "Ñandú 雪",
        "n/a",
        "NULL",
        "\\N",
        "007",
        "#1",
        "x" * 10_000,
        "",
        None,
    ]
    zones = create_df(
        spark,
        "zones",
        [(zone_id, name, name, name) for zone_id, name in enumerate(names)],
    )
    landing.land_csv(zones, lake.landing("zones"))
    assert_same_rows(
        read_zone_lookup(spark, lake.landing("zones"), check_unique=True), zones
    )


def test_zone_lookup_reads_capitalized_headers_and_checks_uniqueness(spark, tmp_path):
    lookup = tmp_path / "lookup.csv"
    lookup.write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n1,"North","01",\r\n1,"South","02","Core"\r\n'
    )
    assert to_sorted_rows(read_zone_lookup(spark, str(lookup))) == [
        (1, "North", "01", None),
        (1, "South", "02", "Core"),
    ]
    with pytest.raises(ValidationError):
        read_zone_lookup(spark, str(lookup), check_unique=True)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_schema_and_partitions(spark, tmp_path, file_format):
    lake = Lakehouse.open(spark, str(tmp_path), f"in_{file_format}", file_format)
    table = lake.table("silver", "things", BY_DAY)
    table.overwrite(create_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    replacement_df = create_df(spark, "day int, name string", [(2, "b"), (None, "c")])
    table.overwrite(replacement_df, notes={"load": 2})
    assert_same_rows(table.read(), replacement_df)
    assert table.notes() == {"load": 2}
    assert files.list_partition_folders(spark, table.path, 1) == [
        "day=2",
        f"day={NULL_PARTITION}",
    ]
    assert catalog.list_tables(spark, lake.schema("silver")) == ["things"]
    assert len(catalog.list_schemas(spark, f"{lake.name}_*")) == 3


def test_table_is_readable_after_catalog_entry_is_dropped(spark, lake):
    df = create_df(spark, "day date, id int", [(date(2024, 1, 1), 1), (None, 2)])
    lake.table("silver", "things", BY_DAY).overwrite(df)
    spark.sql(f"DROP TABLE {lake.schema('silver')}.things")
    assert_same_rows(lake.table("silver", "things", BY_DAY).read(), df)


def test_sql_reads_current_version_of_every_table_type(spark, lake):
    df = create_df(spark, SCHEMA, [(1, 1), (None, 2)])
    partitioned = lake.snapshot_table("gold", "split", BY_DAY)
    unpartitioned = lake.snapshot_table("gold", "whole")
    empty = lake.snapshot_table("gold", "unwritten")
    batched = lake.batch_table("bronze", "batches", BY_DAY)
    partitioned.overwrite(df)
    unpartitioned.overwrite(df)
    empty.create_if_missing(df.schema)
    batched.append_batch(df, 0)
    lake.register_tables()
    partitioned.replace_partitions(
        create_df(spark, SCHEMA, [(3, 3)]), {"day=1", "day=3"}
    )
    assert lake.register_tables() == [
        table.name for table in (batched, partitioned, empty, unpartitioned)
    ]
    for table in (batched, partitioned, empty, unpartitioned):
        assert_same_rows(spark.sql(f"SELECT day, id FROM {table.name}"), table.read())
    assert_same_rows(partitioned.read(version=1), df)


def test_unregister_table_rejects_managed_table(spark, lake):
    table_name = f"{lake.schema('gold')}.managed"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.unregister_table(spark, table_name)
    assert spark.table(table_name).count() == 3


def test_lakehouse_name_cannot_be_reused_with_different_root(spark, lake, tmp_path):
    assert Lakehouse.open(spark, lake.root, lake.name) == lake
    with pytest.raises(ValueError, match="already lies at"):
        Lakehouse.open(spark, str(tmp_path), lake.name)


def test_rejected_append_reports_mismatched_columns_and_writes_nothing(spark, lake):
    table = lake.table("bronze", "things")
    table.overwrite(create_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(SchemaMismatch) as exc_info:
        table.append(create_df(spark, "id string, name string", [("2", "b")]))
    assert exc_info.value.misfits == {
        "id": "string, saved as int",
        "name": "not in the table",
    }
    with pytest.raises(SchemaMismatch, match="id"):
        table.append(
            create_df(spark, "id string, name string", [("2", "b")]), evolve=True
        )
    assert to_sorted_rows(table.read()) == [(1, 1)]
    table.append(create_df(spark, "name string, ID int", [("b", 2)]), evolve=True)
    assert to_sorted_rows(table.read()) == [(1, 1, None), (None, 2, "b")]


@pytest.mark.parametrize("kind", [Lakehouse.table, Lakehouse.snapshot_table])
def test_replace_partitions_updates_empties_and_adds_only_target_partitions(
    spark, lake, kind
):
    table = kind(lake, "silver", "things", BY_DAY)
    schema = "day date, id int"
    unchanged, changed, emptied, added = (date(2024, 1, day) for day in (1, 2, 3, 4))
    table.overwrite(
        create_df(
            spark,
            schema,
            [(unchanged, 1), (changed, 2), (changed, 3), (emptied, 4), (None, 5)],
        )
    )
    unchanged_files = {
        path for path in table.read().inputFiles() if f"day={unchanged}" in path
    }
    partitions = {f"day={day}" for day in (changed, emptied, added, NULL_PARTITION)}
    replacement_df = (
        table.read_partitions(partitions)
        .filter("id = 2")
        .union(create_df(spark, schema, [(added, 6)]))
    )
    table.replace_partitions(replacement_df, partitions)
    assert to_sorted_rows(table.read()) == [(unchanged, 1), (changed, 2), (added, 6)]
    assert unchanged_files and unchanged_files <= set(table.read().inputFiles())
    with pytest.raises(ValueError, match=f"day={unchanged}"):
        table.replace_partitions(
            create_df(spark, schema, [(unchanged, 7)]), {f"day={changed}"}
        )
    assert to_sorted_rows(table.read()) == [(unchanged, 1), (changed, 2), (added, 6)]


def test_emptying_numeric_null_partition_fails_before_writing(spark, lake):
    table = lake.table("silver", "things", BY_DAY)
    table.overwrite(create_df(spark, SCHEMA, [(1, 1), (None, 2)]))
    with pytest.raises(ValueError, match="null partition"):
        table.replace_partitions(
            create_df(spark, SCHEMA, [(1, 3)]), {"day=1", f"day={NULL_PARTITION}"}
        )
    assert to_sorted_rows(table.read()) == [(1, 1), (None, 2)]


def test_micro_batch_replay_is_idempotent(spark, lake):
    table = lake.batch_table("silver", "things", BY_DAY)
    assert table.saved_before(0, like=create_df(spark, "day int", [(1,)])) is None
    table.append_batch(create_df(spark, SCHEMA, [(1, 1), (2, 2), (None, 3)]), 0)
    for _ in range(2):
        assert to_sorted_rows(
            table.append_batch(create_df(spark, SCHEMA, [(1, 4)]), 1)
        ) == [(1, 4)]
    assert to_sorted_rows(table.read()) == [(1, 1), (1, 4), (2, 2), (None, 3)]
    assert to_sorted_rows(
        table.saved_before(1, like=create_df(spark, "day int", [(1,), (None,)]))
    ) == [(1, 1), (None, 3)]
    assert table.saved_before(1, like=create_df(spark, "day int", [(9,)])) is None


def test_failed_write_leaves_snapshot_table_unchanged(spark, lake):
    table = lake.snapshot_table("bronze", "things", BY_DAY)
    table.overwrite(create_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    failing_df = table.read().withColumn(
        "id", F.expr("if(day = 2, raise_error('lost'), id + 10)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df, {"day=1", "day=2"})
    assert (table.version(), to_sorted_rows(table.read())) == (1, [(1, 1), (2, 2)])


def test_merge_moves_key_between_partitions_and_can_be_rolled_back(spark, lake):
    table = lake.snapshot_table("bronze", "things", BY_DAY)
    schema = f"{SCHEMA}, version int"
    initial_version = table.overwrite(create_df(spark, schema, [(1, 1, 5), (2, 2, 5)]))
    merge_updates(
        table, create_df(spark, schema, [(3, 1, 6), (3, 2, 4)]), ["id"], ["version"]
    )
    assert to_sorted_rows(table.read()) == [(2, 2, 5), (3, 1, 6)]
    assert to_sorted_rows(table.read(initial_version)) == [(1, 1, 5), (2, 2, 5)]
    assert table.restore(initial_version) == 3
    assert sorted(table.read().inputFiles()) == sorted(
        table.read(initial_version).inputFiles()
    )


def test_load_is_idempotent_and_refreshes_only_affected_partitions(spark, lake):
    source = lake.snapshot_table("silver", "things", BY_DAY)
    counts = lake.snapshot_table("gold", "counts", BY_DAY)
    accepted, versions = [], []
    for load_id, rows in [(0, [(1, 1), (2, 2)]), (1, [(2, 3)]), (1, [(2, 3)])]:
        accepted.append(
            merge_into_partitions(
                source,
                create_df(spark, SCHEMA, rows),
                lambda df: df,
                Load("feed", load_id),
            )
        )
        refresh_derived(counts, source, lambda df: df.groupBy("day").count())
        versions.append(counts.version())
    assert accepted == [True, True, False]
    assert to_sorted_rows(counts.read()) == [(1, 1), (2, 2)]
    assert [counts.changed_since(version) for version in versions] == [
        {"day=2"},
        set(),
        set(),
    ]


def test_journal_rejects_stale_writer(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    assert journal.last() is None
    assert [journal.append({"step": step}) for step in range(9)] == list(range(1, 10))
    with pytest.raises(FileExistsError):
        journal.append({"step": "stale"}, after=8)
    assert journal.last() == {"step": 8}


def test_staging_uses_checkpoint_dir_and_cleans_up_on_context_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "label").startswith(checkpoint_dir)
    retained_df = stage(spark.range(3))
    with staged(spark.range(3)) as temp_df:
        staged_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(checkpoint_dir)
    assert not staged_file.exists()
    assert retained_df.count() == 3
