"""Scanned documents: decode each file into pages, keep per-file errors, assemble texts.

A decoder turns a document's bytes into an ordered list of page texts or an error.
The built-in ``text_pages`` decoder reads files whose pages are UTF-8 text separated by
form feeds, entirely with Spark SQL functions. A real renderer + OCR engine is a Python
callable ``bytes -> list[str]`` wrapped by ``python_decoder``: it runs as an Arrow-batched
pandas UDF on the executors, one file per call, and an exception in one file becomes that
file's error instead of failing the batch.

Pages of a document come from one row, so assembling a document never needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from docmine.functions.text import flatten_newlines

DECODED = StructType([StructField("pages", ArrayType(StringType())),
                      StructField("error", StringType())])


def is_pdf(path: Column) -> Column:
    """Path ends in ``.pdf`` in any letter case (``.pdf.bak`` does not)."""
    return F.lower(path).endswith(".pdf")


def pdf_documents(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """Rows of a binary file listing that are PDF documents, optionally under ``prefix``."""
    cond = is_pdf(F.col("path"))
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    return files.where(cond)


def text_pages(content: Column) -> Column:
    """Built-in decoder: ``struct<pages, error>`` for UTF-8 text pages split by form feeds."""
    empty = F.coalesce(F.length(content), F.lit(0)) == 0
    valid = F.is_valid_utf8(content)
    pages = F.split(content.cast("string"), "\\f", -1)
    return F.struct(
        F.when(~empty & valid, pages).alias("pages"),
        F.when(empty, F.lit("empty file"))
         .when(~valid, F.lit("content is not valid UTF-8")).alias("error"))


def python_decoder(fn: Callable[[bytes], Iterable[str]]) -> Callable[[Column], Column]:
    """Wrap ``fn(bytes) -> [page text, ...]`` (e.g. render at 300 dpi, then OCR each page).

    If ``fn`` yields its pages one by one, those read before a failure are kept beside the error.

    Each Arrow batch holds whole files, so for large scans keep batches small with
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` (a few dozen files).
    """

    def decode_batch(contents: pd.Series) -> pd.DataFrame:
        pages, errors = [], []
        for b in contents:
            found, error = [], None
            try:
                if b is None or len(b) == 0:
                    raise ValueError("empty file")
                for page in fn(bytes(b)):
                    found.append(str(page))
            except Exception as e:  # one bad file must not stop the batch
                error = f"{type(e).__name__}: {e}"
            pages.append(found if found or error is None else None)
            errors.append(error)
        return pd.DataFrame({"pages": pages, "error": errors})

    udf = F.pandas_udf(decode_batch, DECODED)
    return lambda content: udf(content)


def decode_documents(docs: DataFrame, decoder: Callable[[Column], Column] = text_pages) -> DataFrame:
    """``(path, pages, error)``: one row per document, pages null when it could not be read.

    A Python decoder (rendering and OCR) costs seconds per file, so documents are first
    dealt out over the cluster; the built-in decoder is cheap SQL and reads the scan as it comes.
    """
    if decoder is not text_pages:
        docs = docs.repartition("path")
    return (docs.select("path", decoder(F.col("content")).alias("d"))
            .select("path", F.col("d.pages").alias("pages"), F.col("d.error").alias("error")))


def extract_pages(docs: DataFrame, decoder: Callable[[Column], Column] = text_pages) -> DataFrame:
    """One row per page that was read (``error`` null), and one row per document that could not
    be read to its end, with null page and text and a non-empty ``error``.

    Decoding happens once per document: pages and errors come out of the same pass, so an OCR decoder
    never runs twice on a file.
    """
    decoded = decode_documents(docs, decoder)
    pages = F.coalesce("pages", F.array().cast("array<string>"))
    failure = F.when(F.col("pages").isNull(), F.coalesce("error", F.lit("unreadable document"))).otherwise(
        F.coalesce("error", F.when(F.size(pages) == 0, F.lit("document has no pages"))))
    read = F.transform(pages, lambda text, k: F.struct((k + 1).cast("int").alias("page_no"), text.alias("text"), F.lit(None).cast("string").alias("error")))
    failed = F.struct(F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("string").alias("text"), failure.alias("error"))
    rows = F.concat(read, F.when(failure.isNotNull(), F.array(failed)).otherwise(F.array().cast(
        "array<struct<page_no:int,text:string,error:string>>")))
    return decoded.select("path", F.inline(rows))


def assemble_documents(docs: DataFrame, sep: str = " ",
                       decoder: Callable[[Column], Column] = text_pages) -> DataFrame:
    """``(path, text)``: each readable document's pages in order joined by ``sep``."""
    decoded = decode_documents(docs, decoder)
    return (decoded.where("pages IS NOT NULL AND error IS NULL")
            .select("path", F.array_join("pages", sep).alias("text")))


def document_texts(docs: DataFrame, sep: str = " ",
                   decoder: Callable[[Column], Column] = text_pages) -> DataFrame:
    """``(path, text, error)`` for every document; text null and error set when unreadable."""
    decoded = decode_documents(docs, decoder)
    return decoded.select("path", F.when(F.col("error").isNull(), F.array_join("pages", sep)).alias("text"), "error")


def document_texts_for_csv(docs: DataFrame, decoder: Callable[[Column], Column] = text_pages) -> DataFrame:
    """``(filename, extracted_text)``: pages joined with nothing, newlines as spaces."""
    return (assemble_documents(docs, "", decoder)
            .select(F.col("path").alias("filename"),
                    flatten_newlines(F.col("text")).alias("extracted_text")))


def banner_blocks(pages: DataFrame, with_file: bool = True) -> DataFrame:
    """``(path, page_no, block)``: each page led by its banner line, as in an OCR dump."""
    name = F.regexp_extract("path", "[^/]*$", 0)
    head = (F.concat(F.lit("\n\n===== "), name, F.lit(" - Page "), F.col("page_no").cast("string"),
                     F.lit(" =====\n"))
            if with_file else
            F.concat(F.lit("\n\n===== Page "), F.col("page_no").cast("string"), F.lit(" =====\n")))
    return (pages.where(F.col("error").isNull())
            .select("path", "page_no", F.concat(head, F.col("text")).alias("block")))


def duplicate_documents(files: DataFrame) -> DataFrame:
    """Groups of two or more paths with byte-identical, non-empty content.

    Files are grouped by length and SHA-256 of the bytes, so the shuffle carries digests
    rather than contents.
    """
    keyed = (files.where(F.col("length") > 0)
             .select("path", "length", F.sha2(F.col("content"), 256).alias("digest")))
    return (keyed.groupBy("length", "digest")
            .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_paths") >= 2)
            .select(F.col("length").alias("content_length"), "n_paths", "paths"))
