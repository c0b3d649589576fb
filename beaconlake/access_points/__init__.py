"""Access point reports: change history, signal reception and dashboard summaries."""
