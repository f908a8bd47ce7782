"""Writers: catalog tables of the pipeline and staged files."""

from wayfarer.sinks.catalog import (
    Warehouse,
    create_namespaces,
    create_tables,
    drop_month,
    load_code_tables,
    load_entries,
    load_temperatures,
    prepare,
    read_facts,
    replace_table,
    write_report,
)

__all__ = [
    "Warehouse",
    "create_namespaces",
    "create_tables",
    "drop_month",
    "load_code_tables",
    "load_entries",
    "load_temperatures",
    "prepare",
    "read_facts",
    "replace_table",
    "write_report",
]
