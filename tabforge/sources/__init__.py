"""Sources and sinks: declared schemas, file readers and catalog tables."""

from tabforge.sources.files import (delivered_files, read_csv, read_delivered, read_input,
                                    read_source, table_path)
from tabforge.sources.schemas import SCHEMAS, flag_columns, schema_of
from tabforge.sources.tables import (ensure_database, merge_by_key, qualified, query_views,
                                     read_table, replace_table, table_exists)

__all__ = [
    "SCHEMAS", "delivered_files", "ensure_database", "flag_columns", "merge_by_key", "qualified",
    "query_views", "read_csv", "read_delivered", "read_input", "read_source", "read_table",
    "replace_table", "schema_of", "table_exists", "table_path",
]
