"""DuckDB SQL reference queries for the `streams` jobs that have no batch equivalent."""

from tripstrata.queries.shared_sql import IS_OUTLIER, IS_VALID, LAYERS, QUARTILES

CLEAN_AND_REJECTED = f"""
WITH {LAYERS} SELECT * EXCLUDE (pickup_ts, dropoff_ts) FROM (FROM clean UNION ALL BY NAME FROM rejected)
"""

_LATEST_BEFORE = """
seen AS (
    SELECT file_month, max(max(pickup_ts)) OVER (
        ORDER BY file_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM clean GROUP BY 1)"""

DEDUPLICATED_TRIPS = f"""
WITH {LAYERS}, {_LATEST_BEFORE}
SELECT * EXCLUDE (file_month, latest_before), min(file_month) AS file_month
FROM trips JOIN seen USING (file_month)
WHERE {IS_VALID}
  AND (latest_before IS NULL OR tpep_pickup_datetime > date_trunc('millisecond', latest_before) - INTERVAL 35 DAYS)
GROUP BY ALL
"""

TRIPS_PER_WINDOW = f"""
WITH {LAYERS}
SELECT date_trunc('hour', pickup_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1
"""

DEMAND_PER_WINDOW = f"""
WITH {LAYERS}
SELECT date_trunc('hour', pickup_ts) AS window_start, pulocationid, zone, borough, count(*) AS total_trips
FROM clean LEFT JOIN zones ON pulocationid = locationid GROUP BY 1, 2, 3, 4
"""

CLOSED_WINDOWS = f"""
WITH {LAYERS}, {_LATEST_BEFORE},
windowed AS (
    SELECT *, date_trunc('hour', pickup_ts) AS window_start, window_start + INTERVAL 90 MINUTES AS closes_at
    FROM clean JOIN seen USING (file_month))
SELECT window_start, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM windowed
WHERE (latest_before IS NULL OR closes_at > latest_before) AND closes_at <= (SELECT max(pickup_ts) FROM clean)
GROUP BY 1
"""

OUTLIER_ALERTS = f"""
WITH {LAYERS}, history AS (SELECT {QUARTILES} FROM clean WHERE file_month = (SELECT min(file_month) FROM trips))
SELECT trip_id, file_month, tpep_pickup_datetime, trip_distance, fare_amount, lower_bound, upper_bound
FROM clean JOIN history ON {IS_OUTLIER} WHERE file_month > (SELECT min(file_month) FROM trips)
"""
