"""DuckDB reference queries for the deterministic results in `fares`."""

from tripstrata.queries.shared_sql import IS_AIRPORT, IS_OUTLIER, LAYERS, QUARTILES

EXACT_OUTLIERS = f"""
WITH {LAYERS}
SELECT trip_id, file_month, tpep_pickup_datetime, trip_distance, fare_amount, lower_bound, upper_bound FROM outliers
"""

OUTLIERS_PER_RATE_CODE = f"""
WITH {LAYERS}, segments AS (SELECT ratecodeid AS segment, {QUARTILES} FROM clean GROUP BY 1)
SELECT trip_id, file_month, ratecodeid, trip_distance, fare_amount, lower_bound, upper_bound
FROM clean JOIN segments ON ratecodeid IS NOT DISTINCT FROM segment WHERE {IS_OUTLIER}
"""

OUTLIERS_PER_TRIP_TYPE = f"""
WITH {LAYERS}, judged AS (
    SELECT if({IS_AIRPORT}, 'airport', 'other') AS trip_type, if(q1 IS NULL, NULL, fare_amount) AS outlier_fare
    FROM clean LEFT JOIN fences ON {IS_OUTLIER})
SELECT trip_type, count(*) AS total_trips, count(outlier_fare) AS outlier_trips,
       coalesce(sum(outlier_fare), 0) AS outlier_revenue,
       outlier_trips / (SELECT nullif(count(*), 0) FROM outliers) AS share_of_outliers
FROM judged GROUP BY 1
"""

TRIMMING_PASSES = f"""
WITH RECURSIVE {LAYERS},
passes(round_no, low, high, trips_in, q1, q3) AS (
    SELECT 0, '-inf'::DOUBLE, 'inf'::DOUBLE, -1::BIGINT, NULL::DOUBLE, NULL::DOUBLE
    UNION ALL
    SELECT round_no + 1, greatest(low, lower_bound), least(high, upper_bound), n, q1, q3
    FROM (SELECT round_no, low, high, trips_in, count(*) AS n, {QUARTILES}
          FROM (SELECT round_no, low, high, trips_in FROM passes) JOIN clean ON fare_amount BETWEEN low AND high
          GROUP BY 1, 2, 3, 4)
    WHERE n <> trips_in)
SELECT round_no, trips_in, q1, q3, trips_in - coalesce(lead(trips_in) OVER (ORDER BY round_no), trips_in) AS removed
FROM passes WHERE round_no > 0
"""

# Fit the two-feature model using simple regressions, first regressing duration out of fare and distance.
BEST_TARIFF = f"""
WITH {LAYERS},
trip AS (SELECT fare_amount AS y, trip_distance AS x, trip_duration_min AS z FROM clean),
freed AS (
    SELECT *, y - regr_slope(y, z) OVER () * z AS y_left, x - regr_slope(x, z) OVER () * z AS x_left FROM trip),
miles AS (SELECT *, regr_slope(y_left, x_left) OVER () AS per_mile FROM freed WHERE isfinite(x_left)),
fitted AS (
    SELECT *, regr_slope(y - per_mile * x, z) OVER () AS per_minute,
           regr_intercept(y - per_mile * x, z) OVER () AS base_fare
    FROM miles WHERE isfinite(per_mile) QUALIFY var_pop(x_left) OVER () > 1e-12 * var_pop(x) OVER ())
SELECT (SELECT count(*) FROM trip) AS total_trips, min(base_fare) AS base_fare, min(per_mile) AS per_mile,
       min(per_minute) AS per_minute, sqrt(avg((y - base_fare - per_mile * x - per_minute * z) ** 2)) AS rmse
FROM fitted
"""
