"""DuckDB SQL reference queries for `marts`."""

from tripstrata.queries.shared_sql import IS_AIRPORT, LAYERS

TRIPS_BY_HOUR = f"WITH {LAYERS} SELECT * FROM by_hour"

DEMAND_BY_ZONE = f"""
WITH {LAYERS}
SELECT pulocationid, zone, borough, total_trips FROM by_zone LEFT JOIN zones ON pulocationid = locationid
"""

FARE_BY_DISTANCE = f"WITH {LAYERS} SELECT * FROM by_distance"

HOURLY_DEMAND_IN_RANGE = f"""
WITH {LAYERS}
SELECT pickup_date, hour(pickup_ts)::INT AS pickup_hour, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM clean WHERE pickup_date BETWEEN DATE '2024-01-29' AND DATE '2024-02-04' GROUP BY 1, 2
"""

BUSIEST_ZONES = f"""
SELECT (row_number() OVER (ORDER BY total_trips DESC, pulocationid NULLS LAST))::INT AS place, *
FROM ({DEMAND_BY_ZONE}) QUALIFY place <= 20
"""

BOROUGH_SHARES = f"""
SELECT borough, count(*) AS zones, count(*) FILTER (place <= 20) AS top_zones, sum(n)::BIGINT AS total_trips,
       sum(n) / sum(sum(n)) OVER () AS trip_share
FROM (SELECT borough, total_trips AS n, row_number() OVER (ORDER BY total_trips DESC, pulocationid NULLS LAST) AS place
      FROM ({DEMAND_BY_ZONE}))
GROUP BY 1
"""

HOUR_FINDINGS = f"""
WITH {LAYERS}
(SELECT 'most_trips' AS finding, * FROM by_hour ORDER BY total_trips DESC, pickup_hour LIMIT 1)
UNION ALL (SELECT 'fewest_trips', * FROM by_hour ORDER BY total_trips, pickup_hour LIMIT 1)
UNION ALL (SELECT 'highest_avg_fare', * FROM by_hour ORDER BY avg_fare DESC, pickup_hour LIMIT 1)
"""

BUCKET_SUPPORT = f"""
WITH {LAYERS}
SELECT distance_bucket, total_trips, total_trips <= 32 AS thin,
       (sum(total_trips) OVER (ORDER BY distance_bucket))::BIGINT AS cumulative_trips,
       cumulative_trips / (SELECT count(*) FROM clean) AS cumulative_share
FROM by_distance
"""

FLAT_FARES = f"""
WITH {LAYERS}, counts AS (
    SELECT floor(trip_distance)::BIGINT AS distance_bucket, fare_amount, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT distance_bucket, total_trips, fare_amount AS common_fare, n AS common_fare_trips,
       n > total_trips / 2 AND total_trips > 32 AS flat
FROM counts JOIN by_distance USING (distance_bucket)
QUALIFY row_number() OVER (PARTITION BY distance_bucket ORDER BY n DESC, fare_amount) = 1
"""

AIRPORT_SHARE = f"""
WITH {LAYERS}
SELECT hour(pickup_ts)::INT AS pickup_hour, count(*) AS total_trips, count(*) FILTER (airport) AS airport_trips,
       airport_trips / total_trips AS airport_share, avg(fare_amount) FILTER (airport) AS airport_avg_fare,
       avg(fare_amount) FILTER (NOT airport) AS other_avg_fare
FROM (SELECT *, {IS_AIRPORT} AS airport FROM clean) GROUP BY 1
"""

_TRIP_ZONES_JOIN = "clean LEFT JOIN zones p ON pulocationid = p.locationid LEFT JOIN zones d ON dolocationid = d.locationid"

PAIR_DEMAND = f"""
WITH {LAYERS}
SELECT pulocationid, dolocationid, p.zone AS pickup_zone, d.zone AS dropoff_zone, count(*) AS total_trips,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM {_TRIP_ZONES_JOIN} GROUP BY 1, 2, 3, 4
"""

TRIPS_WITH_ZONE_NAMES = f"""
WITH {LAYERS}
SELECT trip_id, tpep_pickup_datetime, fare_amount, pulocationid, p.zone AS pickup_zone, p.borough AS pickup_borough,
       dolocationid, d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM {_TRIP_ZONES_JOIN}
"""

UNMATCHED_ZONES = f"""
WITH {LAYERS}, ends(id, is_pickup) AS (
    SELECT pulocationid, true FROM clean UNION ALL SELECT dolocationid, false FROM clean)
SELECT id AS locationid,
       CASE WHEN id IS NULL THEN 'null_id' WHEN z.locationid IS NULL THEN 'not_in_lookup' ELSE 'unnamed' END AS problem,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM ends LEFT JOIN zones z ON id = z.locationid
WHERE zone IS NULL OR borough IS NULL GROUP BY 1, 2
"""
