"""Reading raw extracts and publishing versioned tables."""

from caretrail.sources.raw import (
    RawSchemaMismatch,
    MissingExtracts,
    land_raw,
    load_raw_tables,
    read_raw_table,
    source_status,
    table_path,
)
from caretrail.sources.store import TableStore

__all__ = [
    "MissingExtracts",
    "RawSchemaMismatch",
    "TableStore",
    "land_raw",
    "load_raw_tables",
    "read_raw_table",
    "source_status",
    "table_path",
]
