"""Sensor fleet reports: health, physical layout and channel congestion."""
