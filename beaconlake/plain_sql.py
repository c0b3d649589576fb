"""Plain SQL reference implementations of each exact query, independent of Spark.

The statements are DuckDB SQL in `<query>.sql` files next to the code. They read the raw tables as
views and may reference `SHARED_RELATIONS`, which are defined the same way.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# In dependency order: each relation may reference earlier ones.
SHARED_RELATIONS = (
    "silver_networks",
    "silver_stations",
    "networks_windowed",
    "ap_window_stats",
    "ssid_bssid_counts",
    "gold_network_metrics",
    "sensor_networks",
    "sensor_stations",
    "located_scans",
    "scan_network_lists",
    "scan_station_lists",
    "nested_scans",
    "archived_documents",
    "archive_restore",
    "parsed_payloads",
    "payload_ingest",
    "decided_labels",
    "sensor_overlap",
    "network_sightings",
    "station_sightings",
)

# Maps jobs that write a table multiple times to the query that defines its expected final state.
FINAL_TABLES = {
    "gold_table_roundtrip": "gold_network_metrics",
    "gold_metrics_merge": "gold_network_metrics",
    "ap_inventory_upsert": "ap_inventory",
    "stream_payload_ingest": "payload_load_log",
    "stream_silver_networks": "silver_networks",
    "stream_gold_metrics": "gold_network_metrics",
    "stream_uploads_to_gold": "gold_network_metrics",
    "stream_scan_archive": "nested_scans",
    "stream_twin_alerts": "twin_alerts",
    "stream_first_sightings": "first_sightings",
    "stream_rogue_watchlist": "watchlist_alerts",
    "stream_sliding_occupancy": "sliding_occupancy",
    "stream_station_presence": "station_presence",
    "stream_sensor_silence": "sensor_outages",
}

# Maps jobs that read rows beyond a raw table's export to (raw table, replacement relation).
EXTENDED_INPUTS = {
    "stream_uploads_to_gold": ("bronze_networks", "networks_with_uploads")
}


def has_sql(query_name: str) -> bool:
    return FINAL_TABLES.get(query_name, query_name) in _SQL_FILES


def build_sql(query_name: str) -> str:
    """Build the complete SQL statement for one of this library's queries."""
    statement = with_shared_relations(
        _read_sql_file(FINAL_TABLES.get(query_name, query_name))
    )
    if query_name not in EXTENDED_INPUTS:
        return statement
    table, relation = EXTENDED_INPUTS[query_name]
    return f"WITH {table} AS (\n{build_sql(relation)})\nSELECT * FROM (\n{statement})"


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations that a statement depends on."""
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if any(name in sql for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql_file(name)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
