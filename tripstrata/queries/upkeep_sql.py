"""DuckDB SQL equivalents of the queries in `upkeep`."""

from tripstrata.queries.shared_sql import IS_VALID, build_layer_ctes


def _build_marts_and_row_counts_sql(raw_sql: str, current_sql: str) -> str:
    return f"""
    WITH raw AS ({raw_sql}), standing AS ({current_sql}), {build_layer_ctes("standing")}
    SELECT mart AS table_name, group_key, total_trips, avg_fare FROM marts
    UNION ALL SELECT 'trips_raw', NULL, count(*), NULL FROM raw
    UNION ALL SELECT 'trips_clean', NULL, count(*), NULL FROM clean
    UNION ALL SELECT 'trips_rejected', NULL, count(*), NULL FROM rejected"""


TABLES_AFTER_WITHDRAWALS = _build_marts_and_row_counts_sql(
    "FROM trips", "FROM raw ANTI JOIN trip_deletes USING (trip_id)"
)

TABLES_AFTER_DELIVERIES = _build_marts_and_row_counts_sql(
    "FROM trips UNION ALL SELECT * EXCLUDE (delivery_no) FROM trip_deliveries",
    "FROM raw",
)

CORRECTED_TRIPS_WITH_SOURCE = f"""
SELECT DISTINCT * FROM (
    SELECT *, NULL::BIGINT AS update_id, 'trip records 2024-01 to 2024-03' AS _source
    FROM trips ANTI JOIN trip_updates USING (trip_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_no, updated_at), 'trip corrections' AS _source FROM trip_updates
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC, update_id DESC) = 1)
WHERE {IS_VALID}
"""
