"""Staging sources: schemas, Parquet and CSV readers, defaults, typed load and data checks."""

from atelier.sources.staging import (
    COLUMNS,
    TABLES,
    Staging,
    add_default_column,
    default_campaign,
    default_discount,
    load_valid,
    raw_schema,
    read_staging,
    read_table,
    type_table,
    typed_staging,
)

__all__ = [
    "COLUMNS",
    "TABLES",
    "Staging",
    "add_default_column",
    "default_campaign",
    "default_discount",
    "load_valid",
    "raw_schema",
    "read_staging",
    "read_table",
    "type_table",
    "typed_staging",
]
