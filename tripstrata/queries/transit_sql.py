"""DuckDB SQL equivalents of the queries in `transit`."""

_POSITIONS = """
checked AS (
    SELECT DISTINCT *, CASE
        WHEN vehicle_id IS NULL THEN 'no_vehicle'
        WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                          AND (latitude <> 0 OR longitude <> 0), false) THEN 'bad_position'
        WHEN NOT coalesce(epoch_us(received_at) - epoch_us(reported_at) BETWEEN 0 AND 1800000000, false)
            THEN 'bad_time' END AS fault
    FROM vehicle_positions),
judged AS (
    SELECT *, coalesce(fault, if(message_id = min(message_id) OVER (PARTITION BY fault, vehicle_id, reported_at),
                                 'clean', 'duplicate')) AS status
    FROM checked),
clean AS (SELECT *, date_trunc('hour', reported_at) AS window_start FROM judged WHERE status = 'clean')"""

POSITION_STATUSES = f"""
WITH {_POSITIONS} SELECT message_id, reported_at, vehicle_id, route_id, latitude, longitude, status FROM judged
"""

ROUTE_ACTIVITY = f"""
WITH {_POSITIONS}
SELECT window_start, route_id, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed
FROM clean GROUP BY 1, 2
"""

EXACT_AREA_DENSITY = f"""
WITH {_POSITIONS}
SELECT window_start, floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell,
       count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM clean GROUP BY 1, 2, 3
"""

LATEST_POSITIONS = f"""
WITH {_POSITIONS}
SELECT vehicle_id, message_id, reported_at, route_id, latitude, longitude, speed
FROM clean QUALIFY reported_at = max(reported_at) OVER (PARTITION BY vehicle_id)
"""

_LAST_PREDICTIONS = """
SELECT * FROM (
    SELECT message_id, reported_at, run_id, route_id, unnest(stop_time_updates) AS stop,
           generate_subscripts(stop_time_updates, 1) AS place
    FROM arrival_updates)
WHERE run_id IS NOT NULL AND reported_at IS NOT NULL AND stop.stop_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, stop.stop_sequence ORDER BY reported_at DESC, message_id DESC, place DESC) = 1
"""

ROUTE_DELAYS = f"""
SELECT date_trunc('hour', stop.arrival_time) AS window_start, route_id, count(*) AS stops,
       avg(stop.delay_seconds) AS avg_delay, max(stop.delay_seconds) AS max_delay
FROM ({_LAST_PREDICTIONS}) WHERE stop.arrival_time IS NOT NULL AND stop.delay_seconds IS NOT NULL GROUP BY 1, 2
"""

CURRENT_ALERTS = """
WITH versions AS (
    SELECT *, list_distinct(route_ids) AS routes, list_filter(active_periods, lambda p: p IS NOT NULL) AS periods
    FROM service_alerts WHERE alert_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY reported_at DESC, message_id DESC) = 1)
SELECT alert_id, unnest(if(len(routes) > 0, routes, [NULL])) AS route_id, reported_at, effect, header_text,
       description_text,
       coalesce(list_bool_or(list_transform(periods, lambda p:
           coalesce(p.start_at, '-infinity') <= TIMESTAMP '2024-04-02 12:00:00'
           AND TIMESTAMP '2024-04-02 12:00:00' < coalesce(p.end_at, 'infinity'))), true) AS active
FROM versions
"""

FEED_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for feed, layer, table, query in [
        (
            "vehicle_positions",
            "bronze",
            "vehicle_positions_raw",
            "FROM vehicle_positions",
        ),
        (
            "vehicle_positions",
            "silver",
            "positions_clean",
            f"{POSITION_STATUSES} WHERE status = 'clean'",
        ),
        (
            "vehicle_positions",
            "silver",
            "positions_quarantine",
            f"{POSITION_STATUSES} WHERE status <> 'clean'",
        ),
        ("vehicle_positions", "gold", "route_activity", ROUTE_ACTIVITY),
        ("vehicle_positions", "gold", "area_density", EXACT_AREA_DENSITY),
        ("vehicle_positions", "gold", "latest_positions", LATEST_POSITIONS),
        ("arrival_updates", "bronze", "arrival_updates_raw", "FROM arrival_updates"),
        ("arrival_updates", "silver", "last_predictions", _LAST_PREDICTIONS),
        ("arrival_updates", "gold", "route_delays", ROUTE_DELAYS),
        ("service_alerts", "bronze", "service_alerts_raw", "FROM service_alerts"),
        (
            "service_alerts",
            "silver",
            "current_alerts",
            f"SELECT DISTINCT alert_id FROM ({CURRENT_ALERTS})",
        ),
        ("service_alerts", "gold", "alerts_by_route", CURRENT_ALERTS),
    ]
)
