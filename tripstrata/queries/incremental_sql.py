"""DuckDB SQL reference queries for `incremental`."""

from tripstrata.queries.shared_sql import (
    IS_OUTLIER,
    LAYERS,
    QUARTILES,
    build_layer_ctes,
    build_merge_ctes,
)

MERGED_TRIPS = f"WITH {build_merge_ctes()} SELECT * FROM merged"

CHANGED_TRIPS = f"""
WITH {build_merge_ctes()},
differing AS ((FROM trips EXCEPT ALL FROM merged) UNION ALL (FROM merged EXCEPT ALL FROM trips)),
earlier AS (SELECT trip_id, count(*) AS n, max(fare_amount) AS fare_before FROM trips GROUP BY 1)
SELECT trip_id, if(n IS NULL, 'inserted', 'updated') AS change, coalesce(n, 0) AS rows_before, fare_before,
       fare_amount AS fare_after
FROM winners SEMI JOIN differing USING (trip_id) LEFT JOIN earlier USING (trip_id)
"""

TRIPS_BEFORE_LAST_DELIVERY = f"""
WITH earlier AS (SELECT * FROM trip_updates WHERE batch_no < (SELECT max(batch_no) FROM trip_updates)),
{build_merge_ctes("earlier")}
SELECT * FROM merged
"""

CLEAN_MERGED_TRIPS = (
    f"WITH {build_merge_ctes()}, {build_layer_ctes('merged')} SELECT * FROM clean"
)

MARTS = f"WITH {LAYERS} SELECT * FROM marts"

CORRECTED_MARTS = (
    f"WITH {build_merge_ctes()}, {build_layer_ctes('merged')} SELECT * FROM marts"
)

FENCES_PER_MONTH = f"""
WITH {LAYERS},
so_far AS (
    SELECT as_of, file_month, fare_amount
    FROM (SELECT DISTINCT file_month AS as_of FROM clean) JOIN clean ON file_month <= as_of),
drawn AS (SELECT as_of, {QUARTILES} FROM so_far GROUP BY 1),
paired AS (
    SELECT *, lag(lower_bound) OVER (ORDER BY as_of) AS old_lower, lag(upper_bound) OVER (ORDER BY as_of) AS old_upper
    FROM drawn)
SELECT as_of AS file_month, count(*) AS total_trips, q1, q3, count(*) FILTER ({IS_OUTLIER}) AS outlier_trips,
       count(*) FILTER (so_far.file_month < as_of AND {IS_OUTLIER} = (fare_amount BETWEEN old_lower AND old_upper))
           AS changed_trips
FROM so_far JOIN paired USING (as_of) GROUP BY as_of, q1, q3
"""

COLUMN_FILL_PER_ATTEMPT = " UNION ALL ".join(
    f"""SELECT {attempt} AS attempt, column_name, {accepted} AS accepted,
               (SELECT count(*) FROM {source}) AS table_rows, non_null_rows
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {source}) ON COLUMNS(*)
              INTO NAME column_name VALUE non_null_rows)"""
    for attempt, accepted, source in [
        (1, "false", "zip_trips"),
        (2, "true", "(FROM zip_trips UNION ALL BY NAME FROM trips)"),
    ]
)
