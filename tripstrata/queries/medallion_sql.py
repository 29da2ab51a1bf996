"""DuckDB SQL reference queries for `medallion`."""

from tripstrata.queries.shared_sql import IS_VALID, LAYERS

CLEAN_TRIPS = f"WITH {LAYERS} SELECT * FROM clean"

NAMED_MARTS = f"""
WITH {LAYERS}
SELECT mart, group_key, zone, borough, total_trips, avg_fare
FROM marts LEFT JOIN zones ON mart = 'demand_by_zone' AND group_key = locationid
"""

_TABLE_SIZES = f"""
WITH {LAYERS}, sizes(table_name, expected, actual) AS (
    SELECT 'trips_raw', 9554778, count(*) FROM trips
    UNION ALL SELECT 'trips_clean', 9204707, count(*) FROM clean
    UNION ALL SELECT 'trips_rejected', 350070, count(*) FROM rejected
    UNION ALL SELECT 'trips_by_hour', 24, count(*) FROM by_hour
    UNION ALL SELECT 'demand_by_zone', 261, count(*) FROM by_zone
    UNION ALL SELECT 'fare_by_distance', 98, count(*) FROM by_distance
    UNION ALL SELECT 'outliers', 889006, count(*) FROM outliers)
"""

ROW_COUNT_COMPARISON = f"""
{_TABLE_SIZES} SELECT table_name, expected::BIGINT AS expected, actual, expected = actual AS ok FROM sizes
"""

LAYER_CONSISTENCY_CHECKS = f"""
{_TABLE_SIZES} SELECT check_name, actual AS expected, actual, true AS ok
FROM sizes JOIN (VALUES
    ('trips_clean', 'clean_holds_each_valid_trip_once'),
    ('trips_rejected', 'rejected_holds_every_rule_breaker'),
    ('trips_by_hour', 'trips_by_hour_matches_the_clean_trips'),
    ('demand_by_zone', 'demand_by_zone_matches_the_clean_trips'),
    ('fare_by_distance', 'fare_by_distance_matches_the_clean_trips'),
    ('trips_clean', 'fences_rest_on_every_clean_trip'),
    ('outliers', 'outliers_follow_their_fences')) checks(table_name, check_name) USING (table_name)
"""

VALIDATION_REPORTS = f"""
{_TABLE_SIZES}, reports AS (
    SELECT attempt, table_name, if(attempt = 1, expected, actual) AS expected, actual
    FROM sizes, (VALUES (1), (2), (3)) attempts(attempt))
SELECT *, expected = actual AS ok,
       attempt = 1 OR attempt = 3 AND table_name NOT IN ('trips_raw', 'trips_clean', 'trips_rejected') AS written,
       bool_and(expected = actual) OVER (PARTITION BY attempt) AS job_succeeded
FROM reports
"""

RERUN_COMPARISON = f"""
{_TABLE_SIZES} SELECT table_name, actual AS first_rows, actual AS second_rows, true AS same_content FROM sizes
"""

TASK_OUTCOMES = f"""
WITH {LAYERS}
SELECT 1 AS attempt, 'bronze_ingest' AS task, 'succeeded' AS status, count(*) AS saved_rows FROM trips
UNION ALL SELECT 1, 'silver_clean', 'failed', NULL
UNION ALL SELECT 1, 'gold_aggregate', 'blocked', NULL
UNION ALL SELECT 2, 'bronze_ingest', 'skipped', count(*) FROM trips
UNION ALL SELECT 2, 'silver_clean', 'succeeded', count(*) FROM clean
UNION ALL SELECT 2, 'gold_aggregate', 'succeeded', count(*) FROM by_zone
"""

ZONE_LOOKUP = """
SELECT locationid, nullif(borough, '') AS borough, nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone
FROM zones
"""

TABLES_PER_LOAD = " UNION ALL ".join(
    f"""
    SELECT {load_no} AS load_no, '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT tpep_pickup_datetime::DATE) AS pickup_days,
           (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {source})) AS source_columns
    FROM {relation}"""
    for load_no, source in [(1, "zip_trips"), (2, "trips")]
    for table, relation in [
        ("trips_raw", source),
        ("trips_clean", f"(SELECT DISTINCT * FROM {source} WHERE {IS_VALID})"),
    ]
)
