"""DuckDB SQL reference queries for `profiling`."""

from tripstrata.queries.shared_sql import IS_VALID, LAYERS

RAW_PROFILE = f"""
WITH {LAYERS}
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE trips)) AS column_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       count(*) FILTER (fare_amount <= 0) AS fare_zero_or_negative,
       count(*) FILTER (trip_distance <= 0) AS distance_zero_or_negative,
       count(*) FILTER (trip_duration_min <= 0) AS duration_zero_or_negative,
       count(*) FILTER (trip_duration_min > 180) AS duration_over_3h
FROM typed
"""

NULL_COUNTS = "SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM trips"

COLUMN_STATISTICS = """
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, file_month))::DOUBLE
    FROM trips),
cells AS (SELECT column_name, cell, if(isfinite(cell), cell, NULL) AS v
          FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE cell))
SELECT column_name, count(v) AS value_count, count(cell) - count(v) AS non_finite_count,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM (DESCRIBE trips) LEFT JOIN cells USING (column_name)
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
GROUP BY column_name
"""

TEXT_STATISTICS = """
SELECT 'store_and_fwd_flag' AS column_name, count(flag) AS value_count,
       count(*) FILTER (flag SIMILAR TO ' *') AS blank_count,
       count(*) FILTER ((flag LIKE ' %' OR flag LIKE '% ') AND flag NOT SIMILAR TO ' *') AS padded_count,
       max(length(flag))::INT AS max_length, min(flag) AS min_value, max(flag) AS max_value
FROM (SELECT store_and_fwd_flag AS flag FROM trips)
"""

DAILY_VOLUMES = f"""
WITH {LAYERS},
calendar AS (
    SELECT unnest(range(file_month, file_month + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT file_month FROM trips)),
days AS (
    SELECT pickup_date, date_trunc('month', pickup_date) AS month, isodow(pickup_date) AS weekday,
           (SELECT count(*) FROM typed WHERE typed.pickup_date = calendar.pickup_date) AS raw_rows,
           (SELECT count(*) FROM clean WHERE clean.pickup_date = calendar.pickup_date) AS total_trips
    FROM calendar),
medians AS (
    SELECT month, weekday, median(raw_rows) AS median_rows, median(total_trips) AS median_trips
    FROM days WHERE total_trips > 0 GROUP BY ALL),
usual AS (
    SELECT pickup_date, raw_rows, total_trips, -quantile_disc(-median_rows, 0.5) AS usual_rows,
           quantile_disc(median_trips, 0.5) AS usual_trips
    FROM days LEFT JOIN medians ON days.weekday = medians.weekday AND days.month <> medians.month GROUP BY ALL)
SELECT *, CASE WHEN total_trips = 0 THEN 'missing' WHEN usual_trips IS NULL THEN 'unjudged'
               WHEN 3 * total_trips < 2 * usual_trips THEN 'low' WHEN 2 * raw_rows > 3 * usual_rows THEN 'high'
               ELSE 'ok' END AS verdict
FROM usual
"""

ANOMALY_IMPACT = f"WITH {LAYERS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({condition}) AS affected_rows,
               100 * affected_rows / nullif(count(*), 0) AS affected_pct FROM typed"""
    for name, condition in {
        "fare_amount <= 0": "fare_amount <= 0",
        "trip_distance <= 0": "trip_distance <= 0",
        "passenger_count = 0": "passenger_count = 0",
        "passenger_count null": "passenger_count IS NULL",
        "ratecodeid = 99": "ratecodeid = 99",
        "duration <= 0": "trip_duration_min <= 0",
        "duration > 3h": "trip_duration_min > 180",
    }.items()
)

FAULT_COMBINATIONS = f"""
WITH {LAYERS}
SELECT CASE WHEN fare_amount >= 500 THEN 'high' WHEN fare_amount > 0 THEN 'ok'
            WHEN fare_amount <= 0 THEN 'low' ELSE 'missing' END AS fare_state,
       CASE WHEN trip_distance >= 100 THEN 'high' WHEN trip_distance > 0 THEN 'ok'
            WHEN trip_distance <= 0 THEN 'low' ELSE 'missing' END AS distance_state,
       CASE WHEN trip_duration_min >= 180 THEN 'high' WHEN trip_duration_min > 0 THEN 'ok'
            WHEN trip_duration_min <= 0 THEN 'low' ELSE 'missing' END AS duration_state,
       count(*) AS row_count
FROM typed GROUP BY 1, 2, 3
"""

UNCAPPED_EXTREMES = f"""
WITH {LAYERS}
SELECT count(*) AS kept_rows, count(*) FILTER (trip_distance > 50) AS over_50_miles,
       count(DISTINCT floor(trip_distance)) AS distance_buckets, max(trip_distance) AS max_distance,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM (SELECT DISTINCT * FROM typed)
WHERE fare_amount > 0 AND trip_distance > 0 AND trip_duration_min > 0 AND trip_duration_min < 180
  AND NOT isnan(fare_amount) AND NOT isnan(trip_distance)
"""

SOURCE_DESCRIPTIONS = " UNION ALL ".join(
    f"""SELECT '{source}' AS table_name, count(*) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {source})) AS column_count,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS distinct_rows,
               min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
               count(*) FILTER ({IS_VALID}) AS valid_rows
        FROM {source}""" for source in ("trips", "zip_trips")
)

FILING_DELAYS = """
SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       date_diff('month', pickup_month, file_month)::INT AS months_late
FROM trips GROUP BY 1, 2
"""

PARTITION_SIZES = f"WITH {LAYERS} " + " UNION ALL ".join(
    f"""SELECT '{candidate}' AS candidate, count(*) AS partition_count, min(n) AS min_rows, max(n) AS max_rows,
               max(n) / sum(n) AS largest_share
        FROM (SELECT count(*) AS n FROM clean GROUP BY {partition_key})"""
    for candidate, partition_key in {
        "file_month": "file_month",
        "pickup_date": "pickup_date",
        "pulocationid": "pulocationid",
        "zone_pair": "pulocationid, dolocationid",
    }.items()
)
