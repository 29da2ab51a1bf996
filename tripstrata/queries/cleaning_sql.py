"""DuckDB reference queries for `cleaning`."""

from tripstrata.queries.shared_sql import (
    FIRST_REASON,
    IS_VALID,
    LAYERS,
    DURATION_MINUTES,
)

REJECTED_TRIPS = f"WITH {LAYERS} SELECT * FROM rejected"

DROPPED_ROWS = f"""
WITH dropped AS (SELECT * FROM trips EXCEPT ALL SELECT DISTINCT * FROM trips WHERE {IS_VALID})
SELECT *, {DURATION_MINUTES} AS trip_duration_min,
       coalesce({FIRST_REASON}, CASE
           WHEN fare_amount IS NULL THEN 'fare_amount IS NULL'
           WHEN trip_distance IS NULL THEN 'trip_distance IS NULL'
           WHEN trip_duration_min IS NULL THEN 'trip_duration_min IS NULL'
           ELSE 'duplicate' END) AS rejection_reason
FROM dropped
"""

RETENTION = f"""
WITH {LAYERS}
SELECT (SELECT count(*) FROM trips) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM rejected) AS rejected_rows,
       round(100 * (SELECT count(*) FROM clean) / (SELECT nullif(count(*), 0) FROM trips), 2) AS retained_pct
"""

ROWS_PER_REASON = (
    f"WITH {LAYERS} SELECT rejection_reason, count(*) AS count FROM rejected GROUP BY 1"
)

ROW_RECONCILIATION = f"""
WITH {LAYERS}
SELECT file_month, count(*) AS raw_rows,
       count(DISTINCT typed) FILTER ({IS_VALID}) AS clean_rows,
       count({FIRST_REASON}) AS rejected_rows,
       count(*) FILTER ({IS_VALID}) - clean_rows AS duplicate_rows,
       count(*) FILTER ({FIRST_REASON} IS NULL AND fare_amount + trip_distance + trip_duration_min IS NULL)
           AS null_dropped_rows
FROM typed GROUP BY file_month
"""

RETENTION_PER_RULE_SET = f"""
WITH {LAYERS},
uncapped AS (
    SELECT DISTINCT * FROM typed
    WHERE fare_amount > 0 AND trip_distance > 0 AND trip_duration_min > 0 AND trip_duration_min < 180
      AND NOT isnan(fare_amount) AND NOT isnan(trip_distance)),
retained(version, retained_rows) AS (
    SELECT 1, count(*) FROM uncapped
    UNION ALL SELECT 2, count(*) FROM uncapped WHERE trip_distance < 100
    UNION ALL SELECT 3, count(*) FROM clean
    UNION ALL SELECT 4, count(*) FROM clean WHERE fare_amount > 1)
SELECT *, 100 * retained_rows / (SELECT nullif(count(*), 0) FROM trips) AS retained_pct,
       lag(retained_rows) OVER (ORDER BY version) - retained_rows AS newly_dropped
FROM retained
"""

MOVED_ROWS = f"""
WITH {LAYERS}, moved AS (
    SELECT *, 'rejected' AS moved_to FROM clean WHERE fare_amount <= 1
    UNION ALL
    SELECT DISTINCT *, 'clean' FROM typed
    WHERE trip_duration_min = 180 AND fare_amount > 1 AND fare_amount < 500
      AND trip_distance > 0 AND trip_distance < 100)
SELECT trip_id, file_month, fare_amount, trip_distance, trip_duration_min, moved_to FROM moved
"""

RECORDS_ACROSS_FILES = f"""
SELECT * EXCLUDE (file_month), min(file_month) AS file_month, count(*) AS copies, count(DISTINCT file_month) AS files
FROM trips WHERE {IS_VALID} GROUP BY ALL
"""

INCOMPLETE_FLAGS = f"""
WITH {LAYERS}
SELECT trip_id, file_month, passenger_count, ratecodeid, passenger_count IS NULL AS passengers_missing,
       coalesce(passenger_count = 0, false) AS passengers_zero, coalesce(ratecodeid = 99, false) AS rate_code_unknown,
       passengers_missing OR passengers_zero OR rate_code_unknown AS incomplete
FROM clean
"""

REFUNDED_FARES = f"""
WITH {LAYERS},
charges AS (SELECT trip_id, fare_amount, count(*) AS clean_rows FROM clean GROUP BY 1, 2),
refunds AS (
    SELECT trip_id, -fare_amount AS fare_amount, count(*) AS refund_rows
    FROM (SELECT DISTINCT * FROM trips WHERE fare_amount < 0) GROUP BY 1, 2)
SELECT * FROM charges JOIN refunds USING (trip_id, fare_amount)
"""
