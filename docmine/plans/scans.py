"""Scanned PDF invoices: from files to the staging table of the purchase database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.operators.documents import banner_blocks
from docmine.operators.invoice_lines import page_item_lines
from docmine.operators.print_recognition import recognize_pdf_scans
from docmine.operators.rules import SUPPLIER_RULES
from docmine.plans.extraction import INVOICE_LINES_CSV, LOADED_COLUMNS
from docmine.session import fresh_path
from docmine.sinks.database import database_for
from docmine.sinks.files import write_joined_text, write_single_csv
from docmine.sources.files import scan_dump_pages

SCAN_DUMP, SCAN_TABLE = "scanned_invoices.txt", "scanned_facture_temp"


def load_scanned_invoices(docs: DataFrame, font: DataFrame) -> DataFrame:
    """Recognise scanned invoices, write one text dump, and load the item lines found in it.

    The dump and a semicolon CSV of the lines go to a new folder of this run; the
    staging table is replaced. Header values never pass from one page to the next.
    """
    spark = docs.sparkSession
    pages_path, folder = fresh_path(spark, "scanned_pages"), fresh_path(spark, "exports")
    recognize_pdf_scans(docs, font).write.parquet(pages_path)
    blocks = banner_blocks(spark.read.parquet(pages_path).where(F.col("text").isNotNull()))
    dump = write_joined_text(blocks, "block", f"{folder}/{SCAN_DUMP}", sort_by=["path", "page_no"])
    lines = page_item_lines(scan_dump_pages(spark, dump), [], SUPPLIER_RULES).select(*LOADED_COLUMNS)
    db = database_for(spark)
    db.write(lines, SCAN_TABLE)
    loaded = db.read(SCAN_TABLE)
    write_single_csv(loaded, f"{folder}/{INVOICE_LINES_CSV}", sep=";", sort_by=["num_facture", "ref"])
    return loaded
