"""DuckDB SQL expressions and CTEs shared by the reference queries.

These share no code with the Spark implementation, so the two can be validated against each other.
Timestamps are returned as timezone-naive values in UTC.
"""

DURATION_MINUTES = """(epoch(date_trunc('second', tpep_dropoff_datetime))
              - epoch(date_trunc('second', tpep_pickup_datetime))) / 60"""

TRIP_TIME_COLUMNS = f"""tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
    tpep_pickup_datetime::DATE AS pickup_date, {DURATION_MINUTES} AS trip_duration_min"""

IS_VALID = f"""(fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND {DURATION_MINUTES} > 0 AND {DURATION_MINUTES} < 180)"""

FIRST_REASON = """CASE
    WHEN fare_amount <= 0 THEN 'fare_amount <= 0'
    WHEN fare_amount >= 500 THEN 'fare_amount >= 500'
    WHEN trip_distance <= 0 THEN 'trip_distance <= 0'
    WHEN trip_distance >= 100 THEN 'trip_distance >= 100'
    WHEN trip_duration_min <= 0 THEN 'trip_duration_min <= 0'
    WHEN trip_duration_min >= 180 THEN 'trip_duration_min >= 180' END"""

QUARTILES = """quantile_disc(fare_amount, 0.25) AS q1, quantile_disc(fare_amount, 0.75) AS q3,
    q1 - 1.5::DOUBLE * (q3 - q1) AS lower_bound, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_bound"""

IS_OUTLIER = "(fare_amount < lower_bound OR fare_amount > upper_bound)"

IS_AIRPORT = """(coalesce(pulocationid IN (SELECT locationid FROM zones WHERE service_zone = 'Airport'), false)
    OR coalesce(dolocationid IN (SELECT locationid FROM zones WHERE service_zone = 'Airport'), false))"""


def build_layer_ctes(source_table: str = "trips") -> str:
    """Build CTEs that derive the silver and gold layers from a trips table."""
    return f"""
    typed AS (SELECT *, {TRIP_TIME_COLUMNS} FROM {source_table}),
    clean AS (SELECT DISTINCT * FROM typed WHERE {IS_VALID}),
    rejected AS (SELECT *, {FIRST_REASON} AS rejection_reason FROM typed WHERE rejection_reason IS NOT NULL),
    by_hour AS (
        SELECT hour(pickup_ts)::INT AS pickup_hour, count(*) AS total_trips, round(avg(fare_amount), 2) AS avg_fare
        FROM clean GROUP BY 1),
    by_zone AS (SELECT pulocationid, count(*) AS total_trips FROM clean GROUP BY 1),
    by_distance AS (
        SELECT floor(trip_distance)::BIGINT AS distance_bucket, round(avg(fare_amount), 2) AS avg_fare,
               count(*) AS total_trips
        FROM clean GROUP BY 1),
    marts AS (
        SELECT 'trips_by_hour' AS mart, pickup_hour::BIGINT AS group_key, total_trips, avg_fare FROM by_hour
        UNION ALL SELECT 'demand_by_zone', pulocationid, total_trips, NULL FROM by_zone
        UNION ALL SELECT 'fare_by_distance', distance_bucket, total_trips, avg_fare FROM by_distance),
    fences AS (SELECT {QUARTILES} FROM clean),
    outliers AS (SELECT * FROM clean JOIN fences ON {IS_OUTLIER})"""


def build_merge_ctes(updates_table: str = "trip_updates") -> str:
    """Build CTEs that select the latest update per trip and upsert those updates into the trips."""
    return f"""
    winners AS (
        SELECT * EXCLUDE (update_id, batch_no, updated_at) FROM {updates_table}
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC, update_id DESC) = 1),
    merged AS (SELECT * FROM trips ANTI JOIN winners USING (trip_id) UNION ALL SELECT * FROM winners)"""


LAYERS = build_layer_ctes()
