"""Declared schemas for all inputs.

Ids are numeric and timestamps are wall-clock `timestamp_ntz`, unless a bronze source uses string
ids or time-zone-aware timestamps. In both cases, results are independent of the session time zone.
"""

from collections.abc import Iterable

# The alternative data type that a source may use for each of these columns.
ALTERNATIVE_TYPES = {
    ("id", "string"),
    ("scan_id", "string"),
    ("received_at", "timestamp"),
}

BRONZE_SCANS = "id bigint, device_id string, received_at timestamp_ntz"
BRONZE_NETWORKS = (
    "id bigint, scan_id bigint, ssid string, bssid string, rssi int, channel int, "
    "encryption string, received_at timestamp_ntz"
)
BRONZE_STATIONS = "id bigint, scan_id bigint, mac string, rssi int, channel int, received_at timestamp_ntz"
ARCHIVE_OBJECTS = (
    "object_path string, bucket string, written_at timestamp_ntz, body string"
)
SCAN_PAYLOADS = "payload_id bigint, received_at timestamp_ntz, body string"
AP_LABELS = "label_id bigint, bssid string, is_rogue boolean, labelled_at timestamp_ntz"

INPUTS = {
    "bronze_scans": BRONZE_SCANS,
    "bronze_networks": BRONZE_NETWORKS,
    "bronze_stations": BRONZE_STATIONS,
    "archive_objects": ARCHIVE_OBJECTS,
    "scan_payloads": SCAN_PAYLOADS,
    "ap_labels": AP_LABELS,
}

# Element fields of the two arrays in a JSON scan document, in the sort order of archived arrays.
NETWORK_FIELDS = ("rssi", "ssid", "bssid", "channel", "encryption")
STATION_FIELDS = ("mac", "rssi", "channel")
READING_ARRAYS = (
    "networks array<struct<rssi:int, ssid:string, bssid:string, channel:int, encryption:string>>, "
    "stations array<struct<mac:string, rssi:int, channel:int>>"
)
PAYLOAD_BODY = f"device_id string, {READING_ARRAYS}"
SCAN_DOCUMENT = (
    f"scan_id string, device_id string, received_at string, {READING_ARRAYS}"
)


def adapt_schema(declared_ddl: str, stored_dtypes: Iterable[tuple[str, str]]) -> str:
    """Return a flat DDL schema updated with any allowed alternative types in `stored_dtypes`."""
    types = dict(field.split() for field in declared_ddl.split(","))
    types.update(
        (name, dtype)
        for name, dtype in ALTERNATIVE_TYPES & set(stored_dtypes)
        if name in types
    )
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
