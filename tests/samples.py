"""Small test datasets and record factories. All trips, zones and messages are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.sources import schemas

Record = dict[str, Any]

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def _parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, defaulting the date to 2024-04-01 if only a time is given."""
    return text and datetime.fromisoformat(
        text if "-" in text else f"2024-04-01 {text}"
    )


def make_trip(
    trip_id: int,
    at: str | None = "2024-01-15 08:00",
    seconds: float | None = 600,
    **overrides: Any,
) -> Record:
    """Build a trip record, defaulting to a valid January trip of 2.5 miles with a fare of 12."""
    pickup_ts = _parse_timestamp(at)
    defaults = {
        "trip_id": trip_id,
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_ts,
        "tpep_dropoff_datetime": (
            None
            if pickup_ts is None or seconds is None
            else pickup_ts + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "tip_amount": 2.0,
        "file_month": JANUARY,
    }
    return defaults | overrides


def make_update(
    update_id: int, trip: Record, at: str = "10:00", batch_no: int = 1
) -> Record:
    """Build an update message containing the full new state of a trip."""
    return {
        "update_id": update_id,
        "batch_no": batch_no,
        "updated_at": _parse_timestamp(at),
    } | trip


def make_withdrawal(delete_id: int, trip_id: int | None, batch_no: int = 1) -> Record:
    """Build a delete message for a trip."""
    return {
        "delete_id": delete_id,
        "batch_no": batch_no,
        "deleted_at": _parse_timestamp("10:00"),
        "trip_id": trip_id,
    }


def _make_message(message_id: int, at: str | None, lag: float) -> Record:
    received_at = _parse_timestamp(at or "08:00") + timedelta(seconds=lag)
    return {
        "message_id": message_id,
        "reported_at": _parse_timestamp(at),
        "received_at": received_at,
    }


def make_position(
    message_id: int,
    vehicle: str | None,
    at: str | None,
    lag: float = 5,
    **overrides: Any,
) -> Record:
    """Build a vehicle position message for route 7, received `lag` seconds after it was reported."""
    defaults = {
        "vehicle_id": vehicle,
        "route_id": "7",
        "latitude": 10.005,
        "longitude": -20.005,
        "speed": 8.0,
    }
    return _make_message(message_id, at, lag) | defaults | overrides


def stop(
    stop_sequence: int | None, arrival_time: str | None, delay_seconds: int | None
) -> Record:
    """Build the arrival prediction for one stop."""
    return {
        "stop_sequence": stop_sequence,
        "arrival_time": _parse_timestamp(arrival_time),
        "delay_seconds": delay_seconds,
    }


def make_arrival(
    message_id: int,
    run: str | None,
    at: str | None,
    stops: list | None,
    lag: float = 5,
    **overrides,
) -> Record:
    """Build a message with arrival predictions for a run on route 7."""
    return (
        _make_message(message_id, at, lag)
        | {"run_id": run, "route_id": "7", "stop_time_updates": stops}
        | overrides
    )


def make_active_period(start: str | None, end: str | None) -> Record:
    """Build a time interval during which an alert is active."""
    return {"start_at": _parse_timestamp(start), "end_at": _parse_timestamp(end)}


def make_alert(
    message_id: int,
    name: str | None,
    at: str | None,
    routes: list | None,
    lag: float = 5,
    **overrides,
) -> Record:
    """Build one version of a service alert."""
    defaults = {
        "alert_id": name,
        "effect": "DETOUR",
        "route_ids": routes,
        "header_text": f"version {message_id}",
    }
    return _make_message(message_id, at, lag) | defaults | overrides


def _create_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.SCHEMAS_BY_NAME.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or an input dataset name."""
    return spark.createDataFrame(
        _create_arrow_table(schema, rows),
        StructType.fromDDL(schemas.SCHEMAS_BY_NAME.get(schema, schema)),
    )


def write_data_folder(folder: Path, **datasets: list[Record]) -> str:
    """Write each input dataset round-robin across three Parquet files. Omitted datasets are written empty."""
    for name in schemas.SCHEMAS_BY_NAME:
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                _create_arrow_table(name, datasets.get(name, [])[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def _edge_case_trips() -> list[Record]:
    pickup_dates = {JANUARY: "2024-01-30", FEBRUARY: "2024-02-04", MARCH: "2024-03-10"}
    typical_trips = [
        make_trip(
            1000 * month.month + i,
            f"{pickup_date} {i % 5 + 6:02}:{i:02}",
            seconds=300 + 97 * (i * i % 13),
            trip_distance=0.5 + i % 7,
            fare_amount=4.0 + 3 * (i % 7) + i % 4 + month.month,
            pulocationid=1 + i % 4,
            file_month=month,
        )
        for month, pickup_date in pickup_dates.items()
        for i in range(30)
    ]
    boundary_trips = [
        *[
            make_trip(10, fare_amount=fare)
            for fare in (
                -1.0,
                -0.5,
                0.0,
                0.01,
                1.0,
                499.99,
                500.0,
                nan,
                inf,
                -inf,
                None,
            )
        ],
        *[
            make_trip(11, trip_distance=miles)
            for miles in (0.0, 0.99, 1.0, 99.99, 100.0, 1e20, nan, None)
        ],
        *[
            make_trip(12, seconds=seconds)
            for seconds in (-60, 0, 1, 10_799, 10_800, 10_800, 10_801, None)
        ],
        *[
            make_trip(13, "2024-02-04 09:00", fare_amount=fare, file_month=FEBRUARY)
            for fare in (-0.5, 499.5, None)
        ],
    ]
    anomalous_trips = [
        make_trip(20, at=None),
        make_trip(21, fare_amount=None, trip_distance=0.0),
        make_trip(22, fare_amount=-3.0, trip_distance=0.0),
        make_trip(23, "2024-01-15 08:00:00.900", seconds=0.2),
        make_trip(24, "2024-01-15 08:00:00.100", seconds=0.8),
        make_trip(25, "2024-03-10 01:50", seconds=4800, file_month=MARCH),
        make_trip(26, "2024-03-10 02:30", file_month=MARCH),
        make_trip(27, "1969-12-31 23:59:59.500", seconds=0.6),
        make_trip(28, "2024-01-30 10:40", file_month=FEBRUARY),
        make_trip(29, "2009-01-01 00:10", file_month=MARCH),
        make_trip(30, passenger_count=None, ratecodeid=None, store_and_fwd_flag=None),
        make_trip(31, passenger_count=0, ratecodeid=99),
        make_trip(32, pulocationid=None, dolocationid=999),
        make_trip(33, pulocationid=999, dolocationid=None),
        make_trip(
            34,
            "2024-03-10 05:00",
            fare_amount=70.0,
            ratecodeid=2,
            dolocationid=5,
            file_month=MARCH,
        ),
        make_trip(
            34,
            "2024-03-10 05:00",
            fare_amount=-70.0,
            ratecodeid=2,
            dolocationid=5,
            file_month=MARCH,
        ),
        *[make_trip(35, store_and_fwd_flag=flag) for flag in ("N", "n", "N ", "", " ")],
        *[make_trip(36, file_month=month) for month in (JANUARY, JANUARY, FEBRUARY)],
    ]
    hot_key_duplicates = [make_trip(40, "2024-02-04 07:30", file_month=FEBRUARY)] * 70
    return typical_trips + boundary_trips + anomalous_trips + hot_key_duplicates


def _edge_case_updates() -> list[Record]:
    return [
        make_update(
            1, make_trip(40, "2024-02-04 07:30", fare_amount=15.0, file_month=FEBRUARY)
        ),
        make_update(2, make_trip(29, "2024-03-10 09:00", file_month=MARCH), at="12:00"),
        make_update(3, make_trip(29, fare_amount=99.0), at="09:00", batch_no=2),
        make_update(4, make_trip(22)),
        make_update(5, make_trip(31, fare_amount=-1.0)),
        make_update(6, make_trip(32, pulocationid=None, dolocationid=999)),
        make_update(7, make_trip(33, fare_amount=None, tip_amount=None)),
        make_update(8, make_trip(90, "2024-04-01 09:00", file_month=APRIL)),
        make_update(
            9,
            make_trip(90, "2024-04-01 09:00", fare_amount=13.0, file_month=APRIL),
            batch_no=2,
        ),
        *[
            make_update(
                10, make_trip(91, "2024-04-01 09:30", file_month=APRIL), batch_no=2
            )
        ]
        * 2,
        make_update(11, make_trip(10, fare_amount=nan), batch_no=2),
    ]


def _edge_case_withdrawals() -> list[Record]:
    first_batch = [
        make_withdrawal(delete_id, trip_id)
        for delete_id, trip_id in enumerate([40, 10, None, 777])
    ]
    return [
        *first_batch,
        first_batch[0],
        make_withdrawal(5, 40, batch_no=2),
        make_withdrawal(6, 29, batch_no=2),
    ]


def _edge_case_deliveries() -> list[Record]:
    april_trip = make_trip(90, "2024-04-01 09:00", file_month=APRIL)
    first_delivery = [
        april_trip,
        april_trip,
        make_trip(36),
        make_trip(36, file_month=APRIL),
        april_trip | {"fare_amount": 0.0},
    ]
    second_delivery = [
        april_trip,
        april_trip | {"tip_amount": 5.0},
        april_trip | {"fare_amount": 0.0},
        april_trip | {"fare_amount": None},
    ]
    return [
        row | {"delivery_no": delivery_no}
        for delivery_no, rows in [(2, first_delivery), (10, second_delivery)]
        for row in rows
    ]


def _edge_case_positions() -> list[Record]:
    return [
        *[
            make_position(
                100 + step, f"bus {step % 3}", f"{8 + step // 6:02}:{step % 6}0"
            )
            for step in range(12)
        ],
        *[make_position(1, "bus 0", "08:05")] * 9,
        make_position(2, "bus 0", "08:05", lag=1800, latitude=10.5),
        make_position(4, "bus 1", "08:04", lag=0),
        make_position(3, "bus 1", "08:04", lag=1800, speed=nan),
        make_position(5, "bus 1", "08:06", lag=1800.000001),
        make_position(6, "bus 1", "08:07", lag=-1),
        make_position(7, "bus 1", None),
        *[make_position(8, None, "08:08", latitude=None)] * 2,
        make_position(9, "bus 2", "08:09", latitude=0.0, longitude=0.0),
        make_position(10, "bus 2", "08:11", latitude=nan),
        make_position(11, "bus 2", "08:12", longitude=180.5),
        make_position(
            12,
            "BUS 2",
            "08:13",
            latitude=-90.0,
            longitude=180.0,
            route_id="07",
            speed=inf,
        ),
        make_position(13, "", "09:14", latitude=0.0, route_id=None, speed=None),
    ]


def _edge_case_arrivals() -> list[Record]:
    return [
        make_arrival(
            1,
            "a",
            "08:00",
            [stop(1, "08:10", 600), stop(2, "08:55", 30), stop(3, "08:58", 10)],
        ),
        *[
            make_arrival(
                2,
                "a",
                "08:20",
                [
                    stop(2, "09:01", 90),
                    stop(2, "09:02", -20),
                    None,
                    stop(None, "09:00", 1),
                ],
            )
        ]
        * 2,
        make_arrival(3, "a", "08:30", [stop(1, None, None)]),
        make_arrival(4, "a", "07:00", [stop(3, "11:00", 999)], lag=9000),
        make_arrival(6, "b", "08:40", [stop(1, "09:10", 5)], route_id=None),
        make_arrival(5, "b", "08:40", [stop(1, "09:20", 50)], lag=3000),
        make_arrival(7, None, "08:41", [stop(1, "09:10", 5)]),
        make_arrival(8, "c", None, [stop(1, "09:10", 5)]),
        make_arrival(9, "c", "08:42", None),
        make_arrival(10, "c", "08:43", []),
    ]


def _edge_case_alerts() -> list[Record]:
    noon = "2024-04-02 12:00"
    return [
        make_alert(1, "works", "08:00", ["7", "8", "9"]),
        *[
            make_alert(
                2,
                "works",
                "2024-04-02 08:00",
                ["7", "7", None, "07"],
                active_periods=[make_active_period(noon, None)],
            )
        ]
        * 2,
        make_alert(3, "works", "07:00", ["1"], lag=100_000),
        make_alert(
            5,
            "parade",
            "09:00",
            [],
            active_periods=[make_active_period(None, noon), None],
        ),
        make_alert(4, "parade", "09:00", ["2"], lag=90_000),
        make_alert(
            6,
            "snow",
            "10:00",
            None,
            active_periods=[None],
            description_text="línea\n雪 " * 5000,
        ),
        make_alert(
            7,
            "ice",
            "10:00",
            [None],
            active_periods=[
                make_active_period("08:00", "09:00"),
                make_active_period(None, None),
            ],
        ),
        make_alert(8, None, "11:00", ["3"]),
        make_alert(9, "undated", None, ["3"]),
    ]


ZONES = [
    (1, "North", 'Pier "A", east \\ side', "Core"),
    (2, "North", " Café\nQuarter ", "Core"),
    (3, None, "007", "n/a"),
    (4, "South", "", "airport"),
    (5, "South", "Airfield", "Airport"),
    (6, "South", None, None),
]


def edge_case_inputs() -> dict[str, list]:
    """Return all input datasets, covering boundary values, nulls, NaN, ties, late rows and a hot key (a third of trips)."""
    zip_trip_columns = (
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
    )
    historical_trips = [make_trip(0, "2023-10-05 08:00")] * 2 + [
        make_trip(0, at=None),
        make_trip(0, "2023-11-05 08:00", fare_amount=nan),
    ]
    return {
        "trips": _edge_case_trips(),
        "trip_updates": _edge_case_updates(),
        "trip_deletes": _edge_case_withdrawals(),
        "trip_deliveries": _edge_case_deliveries(),
        "zip_trips": [
            {name: row[name] for name in zip_trip_columns} | {"pickup_zip": 99901}
            for row in historical_trips
        ],
        "zones": ZONES,
        "vehicle_positions": _edge_case_positions(),
        "arrival_updates": _edge_case_arrivals(),
        "service_alerts": _edge_case_alerts(),
    }
