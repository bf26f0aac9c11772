"""Reading the nine source tables and writing the report's tables."""

from tillsight.sources.tables import (
    REQUIRED_COLUMNS,
    SOURCE_TABLES,
    MissingColumnsError,
    Sources,
    missing_columns,
    read_table,
    require_columns,
)
from tillsight.sources.store import TableStore, shared_folder

__all__ = [
    "REQUIRED_COLUMNS",
    "SOURCE_TABLES",
    "MissingColumnsError",
    "Sources",
    "TableStore",
    "missing_columns",
    "read_table",
    "require_columns",
    "shared_folder",
]
