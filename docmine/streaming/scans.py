"""Scanned invoices as they arrive: each new PDF file is recognised once and its item lines loaded.

The files are a ``binaryFile`` stream, so Spark's checkpoint remembers which of them were read. Every
batch is recognised, parsed and loaded under its number. If a batch is repeated after a crash, its rows
replace those of the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmine.operators.invoice_lines import page_item_lines
from docmine.operators.print_recognition import recognize_pdf_scans
from docmine.operators.rules import SUPPLIER_RULES
from docmine.streaming.ingest import start

FILES = "path string, modificationTime timestamp, length bigint, content binary"
SCAN_LINES = "scanned_invoice_lines"


def scan_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in ``folder`` and the folders below it, with their bytes."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def scanned_lines(docs: DataFrame, font: DataFrame) -> DataFrame:
    """The item lines of scanned PDF invoices by ``path, page_no, line_no``, and a row with ``error`` for each unreadable file.

    Every page is parsed on its own, so header values never pass from one to the next.
    """
    pages = recognize_pdf_scans(docs, font).withColumnRenamed("text", "body")
    lines = page_item_lines(pages, ["path", "page_no", "error"], SUPPLIER_RULES, keep_pages=True)
    return (lines.where("line_no IS NOT NULL OR error IS NOT NULL")
            .select("path", "page_no", "line_no", *[r.name for r in SUPPLIER_RULES],
                    "ref", "designation", "qte", "prix_unit", "montant", "tva", "error"))


def ingest_scans(stream: DataFrame, font: DataFrame, db, path: str, checkpoint_dir: str, table: str = SCAN_LINES,
                 available_now: bool = True):
    """Load the item lines of newly arrived scans into ``table`` of ``db``, whose files may lie under ``path``.

    ``stream`` has ``path`` and ``content``. An unreadable file leaves a row with its error and stops nothing.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        db.load_batch(scanned_lines(batch, font), table, batch_id, path)

    return start(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir), available_now)
