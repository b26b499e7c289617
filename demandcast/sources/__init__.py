"""Readers: stored tables, landing-folder CSV extracts and the text forecast log."""

from demandcast.sources.tables import read_forecast_log, read_landing_files, read_order_lines, read_table

__all__ = ["read_forecast_log", "read_landing_files", "read_order_lines", "read_table"]
