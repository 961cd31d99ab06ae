"""Database jobs: export purchase tables to CSV folders and list what the database holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.sinks.files import write_csv
from docmine.sources.files import scan_csv

# The purchase model's tables as the database names them: invoices, suppliers, lines.
PURCHASE_TABLES = ["facture", "fournisseur", "achat"]


def export_tables(db, tables: list[str], root: str, sep: str = ",") -> DataFrame:
    """Write each table to ``<root>/<table>_export`` (CSV with header; the folder must not
    exist yet) and report ``(table_name, path, n_rows)`` counted from the written files."""
    reports = []
    for t in tables:
        df = db.read(t)
        path = f"{root}/{t}_export"
        write_csv(df, path, sep=sep, mode="errorifexists")
        written = scan_csv(df.sparkSession, path, sep)
        reports.append(written.agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(t).alias("table_name"), F.lit(path).alias("path"), "n_rows"))
    return reduce(DataFrame.unionByName, reports)


def restore_tables(db, tables: list[str], root: str) -> DataFrame:
    """Export each table to ``<root>/<table>_export``, replacing an earlier export, and read it back.

    One row per restored row: ``table_name`` and ``fields``, its values as text in column order. Null
    and empty texts both come back as null; every other character survives.
    """
    restored = []
    for t in tables:
        path = f"{root}/{t}_export"
        write_csv(db.read(t), path)
        rows = scan_csv(db.spark, path)
        values = [F.nullif(F.col(f"`{c}`"), F.lit("")) for c in rows.columns]
        restored.append(rows.select(F.lit(t).alias("table_name"), F.array(*values).alias("fields")))
    return reduce(DataFrame.unionByName, restored)


def list_tables(db) -> DataFrame:
    """``(database, table_name)`` of every table the database holds."""
    return db.tables()
