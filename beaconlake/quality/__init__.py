"""Data-quality reports on the raw tables and the effects of the cleaning rules."""
