"""Readers for the source tables and the raw CSV extracts."""

from layerhouse.sources.csv_files import read_extract
from layerhouse.sources.tables import read_bronze, read_table, scan_table

__all__ = ["read_bronze", "read_extract", "read_table", "scan_table"]
