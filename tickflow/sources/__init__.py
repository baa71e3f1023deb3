"""Sources: raw-table scans, the payload archive, the REST poller and change-log streams."""

from tickflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
