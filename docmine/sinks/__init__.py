"""Writers: CSV folders, single named CSV or text files, per-run outputs and databases."""
from docmine.sinks.database import CatalogDatabase, JdbcDatabase, database_for

__all__ = ["CatalogDatabase", "JdbcDatabase", "database_for"
           ]
