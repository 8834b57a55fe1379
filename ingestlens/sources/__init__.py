"""Sources and sinks: declared table schemas, JDBC, text, CSV and search-index I/O."""

from ingestlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
