"""Fitted models. Parameters that scale with fleet size are DataFrames, applied through joins."""
