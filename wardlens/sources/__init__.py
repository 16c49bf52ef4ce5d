"""Table readers, CSV intake and CSV export."""

from wardlens.sources.tables import read_encounters, read_report_requests, read_table, table_path

__all__ = ["read_encounters", "read_report_requests", "read_table", "table_path"]
