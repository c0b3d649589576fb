"""WiFi scan analytics on Spark: turns raw sensor scans into clean tables, archives and alerts."""

__version__ = "0.1.0"
