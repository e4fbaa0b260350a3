"""Sources and sinks: extracts, JDBC reads, validation and report exports."""

from coachledger.sources.tables import conform, read_jdbc_table, read_table, read_tables, register_views, table_path

__all__ = ["conform", "read_jdbc_table", "read_table", "read_tables", "register_views", "table_path"]
