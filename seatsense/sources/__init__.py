"""Table schemas, readers and writers."""

from seatsense.sources.schemas import TABLES
from seatsense.sources.tables import (MissingColumnError, conform, read_jdbc_table,
                                      read_table, read_tables, table_path)

__all__ = [
    "TABLES", "MissingColumnError", "conform", "read_jdbc_table", "read_table",
    "read_tables", "table_path",
    
]
