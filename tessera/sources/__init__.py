"""Input tables: declared schemas and readers."""

from tessera.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
