"""DDL schemas for the input datasets."""

TRIPS = """
    trip_id bigint, vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, file_month date
"""

TRIP_UPDATES = f"update_id bigint, batch_no int, updated_at timestamp_ntz, {TRIPS}"

TRIP_DELETES = "delete_id bigint, batch_no int, deleted_at timestamp_ntz, trip_id bigint, reason string"

TRIP_DELIVERIES = f"{TRIPS}, delivery_no int"

ZIP_TRIPS = """
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int
"""

ZONES = "locationid bigint, borough string, zone string, service_zone string"

_MESSAGE = "message_id bigint, received_at timestamp_ntz, reported_at timestamp_ntz"

VEHICLE_POSITIONS = f"""
    {_MESSAGE}, vehicle_id string, route_id string, latitude double, longitude double,
    bearing double, speed double, occupancy_status string
"""

ARRIVAL_UPDATES = f"""
    {_MESSAGE}, run_id string, route_id string,
    stop_time_updates array<struct<
        stop_sequence: int, stop_id: string, arrival_time: timestamp_ntz,
        delay_seconds: int, schedule_relationship: string>>
"""

SERVICE_ALERTS = f"""
    {_MESSAGE}, alert_id string, cause string, effect string, route_ids array<string>,
    active_periods array<struct<start_at: timestamp_ntz, end_at: timestamp_ntz>>,
    header_text string, description_text string
"""

SCHEMAS_BY_NAME = {
    "trips": TRIPS,
    "trip_updates": TRIP_UPDATES,
    "trip_deletes": TRIP_DELETES,
    "trip_deliveries": TRIP_DELIVERIES,
    "zip_trips": ZIP_TRIPS,
    "zones": ZONES,
    "vehicle_positions": VEHICLE_POSITIONS,
    "arrival_updates": ARRIVAL_UPDATES,
    "service_alerts": SERVICE_ALERTS,
}
