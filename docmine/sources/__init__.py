"""Readers: Parquet tables, text dumps, CSV, binary document folders, JDBC, object storage."""

from docmine.sources.tables import read_table
from docmine.sources.files import scan_csv, scan_csv_inferred, scan_documents, scan_text

__all__ = ["read_table", "scan_csv", "scan_csv_inferred", "scan_documents", "scan_text"]
