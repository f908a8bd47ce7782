"""Readers for raw extracts, code tables, temperature history and staged files."""

from wayfarer.sources.tables import (
    read_table,
    read_arrival_extracts,
    read_city_temperatures,
    read_code_table,
    read_code_tables,
    RawTables,
    dimension_from_mapping,
)
from wayfarer.sources.extracts import read_monthly_extract, with_extract_period

__all__ = [
    "read_table",
    "read_arrival_extracts",
    "read_city_temperatures",
    "read_code_table",
    "read_code_tables",
    "RawTables",
    "dimension_from_mapping",
    "read_monthly_extract",
    "with_extract_period",
]
