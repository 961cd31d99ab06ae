"""Load the project's CSV files into typed tables, and set aside what does not fit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.operators.typed_load import AMOUNT, DATE, LEVEL, QUANTITY, check_records, quarantined_records, typed_records
from docmine.session import fresh_path
from docmine.sinks.database import database_for
from docmine.sources.files import scan_csv

TABLE_RULES = {
    "purchase_lines": {"qte": QUANTITY, "prix_unit": AMOUNT, "montant": AMOUNT},
    "invoice_headers": {"date": DATE},
    "student_records": {"python": LEVEL, "sql": LEVEL, "java": LEVEL},
}


def load_typed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``<folder>/<table>`` of every table with rules into ``<table>_typed``, and all other records into ``<table>_quarantine``.

    Returns one row per value that does not fit: ``table_name, row_key`` (the record's first column), ``column_name, value, repaired``.
    """
    db, found = database_for(spark), []
    for table, rules in TABLE_RULES.items():
        path = fresh_path(spark, "checked_files", table)
        check_records(scan_csv(spark, f"{folder}/{table}"), rules).write.parquet(path)
        checked = spark.read.parquet(path)
        db.write(typed_records(checked, rules), f"{table}_typed")
        db.write(quarantined_records(checked), f"{table}_quarantine")
        found.append(checked.select(F.lit(table).alias("table_name"), F.col(checked.columns[0]).alias("row_key"), F.inline("misfits")))
    return reduce(DataFrame.union, found)
