"""Scanned-document jobs over the binary file table ``scan_files``.

The table has the shape of Spark's ``binaryFile`` source (``path, modification_time,
length, content``); ``docmine.sources.files.scan_documents`` reads a real folder or
bucket prefix into the same shape. Text recognition uses the built-in text-page decoder;
pass another decoder to the operators to run a renderer and OCR engine instead.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.operators import cv
from docmine.operators import documents as docs
from docmine.operators.search import search_documents
from docmine.session import fresh_path, work_path
from docmine.sinks.files import write_run, write_single_csv, write_joined_text
from docmine.sources.tables import read_table

INVOICE_PREFIX = "facture/"
CV_PREFIX = "cv/"
DOCUMENT_CSV = "ocr_factures.csv"
DUMP_FILE = "factures_ocr_result.txt"


def _files(spark, d):
    return read_table(spark, d, "scan_files")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every PDF document; unreadable files give one error row each."""
    return docs.extract_pages(docs.pdf_documents(_files(spark, tables_dir)))


def assemble_documents(spark: SparkSession, tables_dir: str, sep: str = " ") -> DataFrame:
    """Each readable PDF document's pages joined in order by ``sep``."""
    return docs.assemble_documents(docs.pdf_documents(_files(spark, tables_dir)), sep)


def list_pdf_documents(spark: SparkSession, tables_dir: str, prefix: str = INVOICE_PREFIX) -> DataFrame:
    """Every PDF (any extension case) under ``prefix``, columns as stored."""
    return docs.pdf_documents(_files(spark, tables_dir), prefix)


def documents_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of CV documents a profile run handles, unreadable ones included."""
    return (docs.pdf_documents(_files(spark, tables_dir).select("path"), CV_PREFIX)
            .agg(F.count(F.lit(1)).alias("n")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents uploaded more than once under different paths."""
    return docs.duplicate_documents(_files(spark, tables_dir))


def search_scanned_documents(spark: SparkSession, tables_dir: str, query: str = "cable reseau") -> DataFrame:
    """Recognised documents that hold a word of ``query``, best match first, with a preview."""
    return search_documents(assemble_documents(spark, tables_dir), query)


def ocr_documents_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(filename, extracted_text)`` row per readable invoice document, each once,
    also published as one CSV file with a header and doubled quotes, in a new folder of
    this run under ``<shared folder>/docmine/exports``."""
    out = docs.document_texts_for_csv(docs.pdf_documents(_files(spark, tables_dir), INVOICE_PREFIX))
    path = fresh_path(spark, "document_texts")
    out.write.parquet(path)
    rows = spark.read.parquet(path)
    write_single_csv(rows, f"{fresh_path(spark, 'exports')}/{DOCUMENT_CSV}", sep=",", sort_by=["filename"])
    return rows


def ocr_invoice_folder_to_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every readable invoice document as a bannered block, also written,
    ordered by path and page, as one UTF-8 text dump in a new folder of this run under
    ``<shared folder>/docmine/exports``. The file is exactly the blocks joined together.
    """
    pages = docs.extract_pages(docs.pdf_documents(_files(spark, tables_dir), INVOICE_PREFIX))
    blocks = docs.banner_blocks(pages)
    path = fresh_path(spark, "dump_blocks")
    blocks.write.parquet(path)
    rows = spark.read.parquet(path)
    write_joined_text(rows, "block", f"{fresh_path(spark, 'exports')}/{DUMP_FILE}", sort_by=["path", "page_no"])
    return rows


def _cv_texts(spark, d):
    return docs.document_texts(docs.pdf_documents(_files(spark, d), CV_PREFIX), sep=" ")


def extract_cv_profiles(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """One profile row per CV document (errors included), also written as a new CSV
    output stamped with the run time (``yyyyMMdd_HHmmss`` and a short unique suffix)."""
    profiles = cv.cv_profiles(_cv_texts(spark, tables_dir))
    path = fresh_path(spark, "cv_profiles_rows")
    profiles.write.parquet(path)
    rows = spark.read.parquet(path)
    stamp = run_id or f"{datetime.now(timezone.utc).strftime('%Y%m%d_%H%M%S')}-{uuid.uuid4().hex[:8]}"
    write_run(rows, work_path(spark, "cv_profiles"), stamp)
    return rows


def cv_skill_tags_whole_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word skills named in each readable CV."""
    return cv.cv_skill_tags(_cv_texts(spark, tables_dir))


def cv_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CV documents of the same candidate, linked through shared e-mails or phones.

    The contacts of every CV are extracted once and written to a fresh folder under the
    shared folder, so a decoder never runs again for the graph rounds or the final join.
    """
    contacts = cv.cv_profiles(_cv_texts(spark, tables_dir)).select("Fichier", "Email", "Téléphone")
    path = fresh_path(spark, "cv_contacts")
    contacts.write.parquet(path)
    return cv.duplicate_candidates(spark.read.parquet(path))
