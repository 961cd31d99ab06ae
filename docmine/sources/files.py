"""File readers for OCR dumps, CSV exports and scanned document folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmine.session import fresh_path

# Any letter case of the PDF extension: .pdf, .PDF, .Pdf ...
PDF_GLOB = "*.[pP][dD][fF]"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """OCR dump files as ``(path, modified, text)``, one row per file, CRLF kept.

    ``wholetext`` must be passed as the keyword argument; as an option it still splits lines.
    A file is one row and one task, so parallelism comes from the number of files.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"),
        F.col("value").alias("text"),
    )


def scan_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Header CSV with every column read as text; doubled quotes inside quoted fields.

    Quoted fields may hold line breaks, so each file is read by one task. Without such fields,
    ``multi_line=False`` lets many tasks share a large file.
    """
    return spark.read.csv(path, header=True, sep=sep, quote='"', escape='"', inferSchema=False, multiLine=multi_line)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header CSV with inferred types (note: ``007`` becomes 7); one extra pass over the data."""
    return spark.read.csv(path, header=True, sep=sep, quote='"', escape='"', inferSchema=True, multiLine=True)


def scan_documents(spark: SparkSession, root: str, glob: str = PDF_GLOB) -> DataFrame:
    """Binary listing of every document under ``root`` (recursively), any extension case.

    Columns follow the scanned-file table: ``path, modification_time, length, content``.
    Only matching files are opened; the listing itself is distributed by Spark's file index.
    Zero-byte files are not returned by the binary file source.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", glob)
          .option("recursiveFileLookup", "true")
          .load(root))
    return df.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def scan_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """``path, modified, page_index, banner, body`` of each page of text dumps, however large a single file is.

    Files are parted at their banners, whatever the line end, so many tasks share each of them. Pages are numbered within the
    parts that tasks read, and the parts of a file are added up afterwards. A line that only starts like a banner is joined to
    its page again. CR characters are removed.
    """
    part = F.regexp_replace("value", "\r", "")
    whole = F.when(part.startswith("====="), part).otherwise(F.concat(F.lit("====="), part))
    split = Window.partitionBy("path", "split")
    parts = (spark.read.text(path, lineSep="\n=====")
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"),
                     F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
                     part.startswith("=====").alias("opens"), whole.alias("text"))
             .withColumn("first", (F.col("split") == 0) & (F.row_number().over(split.orderBy("place")) == 1))
             .withColumn("banner", F.col("text").rlike(r"(?d)^=====[^\n]*=====(\n|\z)") & (~F.col("first") | F.col("opens")))
             .withColumn("page", F.sum(F.col("banner").cast("int")).over(split.orderBy("place"))))
    staged = fresh_path(spark, "dump_parts")
    parts.write.parquet(staged)
    parts = spark.read.parquet(staged)
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("path", "split").agg(F.max("page").alias("pages"))
              .select("path", "split", F.coalesce(F.sum("pages").over(before), F.lit(0)).alias("earlier")))
    numbered = parts.join(starts, ["path", "split"]).withColumn("page_index", (F.col("earlier") + F.col("page")).cast("int"))
    pages = (numbered.where("page_index > 0").groupBy("path", "modified", "page_index")
             .agg(F.array_sort(F.collect_list(F.struct("split", "place", "text"))).alias("parts"))
             .withColumn("text", F.array_join("parts.text", "\n")))
    cut = F.instr("text", "\n")
    return pages.select("path", "modified", "page_index", F.substring_index("text", "\n", 1).alias("banner"),
                        F.when(cut > 0, F.substr("text", cut)).otherwise("").alias("body"))
