"""Table schemas, the checked loader, the writers and JDBC access (``kedai.sources.jdbc``)."""

from kedai.sources.tables import SCHEMAS, SITE_TABLES, SchemaMismatch, check_schema, load, load_all, load_many, table_path
from kedai.sources.sinks import delimited_lines, export_delimited, write_quarantine, write_version

__all__ = [
    "SCHEMAS", "SITE_TABLES", "SchemaMismatch", "check_schema", "load", "load_all", "load_many", "table_path",
    "delimited_lines", "export_delimited", "write_quarantine", "write_version",
]
