"""OCR text dumps: files -> pages -> ordered lines.

A dump is one text file holding many recognised pages, each led by a banner line
``===== <source file> - Page <n> =====`` (or ``===== Page <n> =====``). Pages are cut with
array functions on the file's own row; pages are then dealt out by their key, which also
drops copies of a file. Order is explicit: ``page_index``
counts pages in file order and ``line_no`` lines within a page, both from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.functions.text import strip

FILE_KEY = ["path", "modified"]
PAGE_KEY = FILE_KEY + ["page_index"]
LINE_KEY = PAGE_KEY + ["line_no"]

# A banner is a whole line that starts and ends with five '=' (multi-line, '\n' lines only).
BANNER_LINE = r"(?md)^=====.*=====$"
BANNER_CAPTURE = r"(?md)^(=====.*=====)$"
# Fields of a banner: optional source file name, then the page number.
BANNER_FIELDS = r"^===== (?:(.*) - )?Page (\d+) =====$"


def _without_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\r", "")


def page_array(text: Column) -> Column:
    """``array<struct<banner, body>>`` of a dump's pages, in file order.

    Text before the first banner is not a page. CR characters are removed first.
    """
    t = _without_cr(text)
    parts = F.split(t, BANNER_LINE)
    banners = F.regexp_extract_all(t, F.lit(BANNER_CAPTURE), 1)
    bodies = F.slice(parts, 2, F.size(banners))
    return F.zip_with(banners, bodies, lambda b, p: F.struct(b.alias("banner"), p.alias("body")))


def dump_pages(files: DataFrame, keep_files: bool = False) -> DataFrame:
    """``(path, modified, page_index, banner, body)``: one row per page, body as cut.

    With ``keep_files``, a file without pages has one row of nulls behind its key.
    """
    explode = F.posexplode_outer if keep_files else F.posexplode
    exploded = files.select(*FILE_KEY, explode(page_array(F.col("text"))).alias("pos", "page"))
    return exploded.select(
        *FILE_KEY,
        (F.col("pos") + 1).cast("int").alias("page_index"),
        F.col("page.banner").alias("banner"),
        F.col("page.body").alias("body"),
    )


def distinct_pages(dumps: DataFrame) -> DataFrame:
    """The pages of every distinct ``(path, modified)``; rows listed twice are copies.

    Copies meet page by page. That one shuffle also spreads the pages over the cluster, so
    the costly parsing of their lines never stays with the task that read a large dump.
    """
    return dump_pages(dumps).dropDuplicates(PAGE_KEY)


def latest_versions(dumps: DataFrame) -> DataFrame:
    """The dumps without those that a later delivery under the same path replaced."""
    newest = dumps.groupBy("path").agg(F.max("modified").alias("modified"))
    return dumps.join(newest, FILE_KEY, "left_semi")


def split_dump_pages(dumps: DataFrame) -> DataFrame:
    """One row per page of every distinct dump file, blank pages included.

    ``text`` is the page body with outer white space removed; ``source_file`` and
    ``page_no`` are read from the banner (``source_file`` null for ``===== Page <n> =====``).
    """
    pages = distinct_pages(dumps)
    return pages.select(
        *PAGE_KEY,
        F.nullif(F.regexp_extract("banner", BANNER_FIELDS, 1), F.lit("")).alias("source_file"),
        F.nullif(F.regexp_extract("banner", BANNER_FIELDS, 2), F.lit("")).cast("int").alias("page_no"),
        strip("body").alias("text"),
    )


def page_lines(body: Column) -> Column:
    """The page's lines after removing outer white space of the whole body."""
    return F.split(strip(body), "\n")


def explode_page_lines(dumps: DataFrame) -> DataFrame:
    """Every line of every page, in order, empty lines included."""
    pages = distinct_pages(dumps)
    return pages.select(
        *PAGE_KEY,
        F.posexplode(page_lines(F.col("body"))).alias("pos", "line"),
    ).select(*PAGE_KEY, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
