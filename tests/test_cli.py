"""End-to-end CLI tests, from landing files to querying the results."""

import json

import pyarrow.parquet as pq

from tests.samples import (
    FEBRUARY,
    ZONES,
    make_trip,
    make_update,
    make_withdrawal,
    write_data_folder,
)
from tripstrata.cli import main, get_named_queries


def test_cli_builds_validates_and_corrects_lakehouse(spark, tmp_path, capsys):
    trips = [
        make_trip(1),
        make_trip(2, fare_amount=0.0),
        make_trip(3, file_month=FEBRUARY),
    ]
    messages = {
        "trip_updates": [make_update(1, make_trip(2))],
        "trip_deletes": [make_withdrawal(1, 3)],
    }
    data_dir = write_data_folder(tmp_path, trips=trips, zones=ZONES, **messages)
    lake_args = [str(tmp_path / "my lake"), "--name", "by_hand"]
    counts_path = tmp_path / "counts.json"
    counts_path.write_text(json.dumps({"trips_clean": 3, "trips_rejected": 0}))

    assert main(["run", *lake_args]) == 1
    assert main(["land", *lake_args, data_dir]) == 0
    assert main(["run", *lake_args, "--resume", "--exact"]) == 0
    assert main(["reload", *lake_args, "2024-02-01"]) == 0
    assert main(["validate", *lake_args]) == 0
    assert main(["validate", *lake_args, "--expect", str(counts_path)]) == 1
    assert main(["correct", *lake_args, f"{data_dir}/trip_updates.parquet"]) == 0
    assert main(["validate", *lake_args, "--expect", str(counts_path)]) == 0
    assert main(["dashboard", *lake_args]) == 0
    assert spark.sql(
        "SELECT total_trips FROM by_hand_gold.dashboard WHERE panel = 'hours'"
    ).collect() == [(3,)]
    assert main(["report", *lake_args]) == 0
    assert "# Data quality report" in capsys.readouterr().out
    assert main(["stream", *lake_args, "trips-once"]) == 0
    assert (
        main(
            [
                "sql",
                *lake_args,
                "SELECT count(*) || ' records' FROM by_hand_silver.trips_once",
            ]
        )
        == 0
    )
    assert "|2 records" in capsys.readouterr().out
    assert main(["withdraw", *lake_args, f"{data_dir}/trip_deletes.parquet"]) == 0
    assert main(["stream", *lake_args, "trips"]) == 0
    assert spark.table("by_hand_bronze.trips_raw").count() == 3
    assert main(["run", *lake_args, "--resume", "--validate"]) == 0
    assert main(["run", *lake_args, "--resume", "--expect", str(counts_path)]) == 1


def test_query_command_writes_full_result(spark, awkward_data, tmp_path):
    assert (
        main(["query", "rule_impact", awkward_data, "--out", str(tmp_path / "result")])
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == 7


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())
