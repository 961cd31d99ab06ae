"""A purchase journal by invoice month, kept current while OCR dumps arrive and are corrected.

What counts is stored in three folders, none of which keeps replaced versions:

- ``dumps``: the newest version of each dump, with what it says of each invoice, dealt into buckets by path;
- ``invoices``: the same rows dealt by invoice number, since an invoice may stand in several dumps;
- ``journal``: one row per invoice, in a folder for each month.

A batch reads only the buckets of its dumps and of the invoices they touch, and rewrites only those and the months whose
entries change. The journal is written first and ``dumps`` last. If a batch is repeated after a crash, it still finds its dumps new
and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.functions.dates import french_date, month_key
from docmine.functions.numbers import TOTAL
from docmine.operators.dumps import FILE_KEY, PAGE_KEY, dump_pages
from docmine.operators.invoice_lines import page_item_lines
from docmine.operators.rules import SUPPLIER_RULES
from docmine.session import fresh_path
from docmine.streaming.ingest import start

BUCKETS = 64
PART = ("path string, modified timestamp_ntz, num_facture string, "
        "first struct<page_index:int,line_no:int,fournisseur:string,date:string>, n_lines bigint, montant decimal(38,3), bucket int")
ENTRY = ("num_facture string, date date, fournisseur string, n_lines bigint, montant decimal(38,3), mois string, month string")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a folder, none if it does not exist yet."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(conf).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _staged(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "journal_batch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replace(rows: DataFrame, path: str, column: str, values: list) -> None:
    """Make ``rows`` all that the folders of ``values`` hold. Each gets an empty row too, so that none is left as it was."""
    spark = rows.sparkSession
    empty = spark.createDataFrame([(v,) for v in values], rows.select(column).schema)
    (rows.unionByName(empty, allowMissingColumns=True).repartition(column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def _bucket(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(BUCKETS))


def _values(df: DataFrame, column: str | Column) -> list:
    """Distinct buckets or months, of which there are few."""
    return [row[0] for row in df.select(column).distinct().collect()]


def invoice_parts(dumps: DataFrame) -> DataFrame:
    """What the newest version of each dump says of each invoice; a dump without invoices has one row of nulls."""
    newest = dumps.groupBy("path").agg(F.max("modified").alias("modified"))
    pages = dump_pages(dumps.join(newest, FILE_KEY, "left_semi"), keep_files=True).dropDuplicates(PAGE_KEY)
    lines = page_item_lines(pages, PAGE_KEY, SUPPLIER_RULES, keep_pages=True)
    return lines.groupBy(*FILE_KEY, "num_facture").agg(
        F.min_by(F.struct("page_index", "line_no", "fournisseur", "date"), F.struct("page_index", "line_no")).alias("first"),
        F.count("line_no").alias("n_lines"), F.sum("montant").cast(TOTAL).alias("montant"))


def journal_entries(parts: DataFrame) -> DataFrame:
    """One journal row per invoice. Its supplier and date come from its earliest line, over all dumps."""
    place = F.struct("path", "modified", "first.page_index", "first.line_no")
    found = parts.where("num_facture IS NOT NULL").groupBy("num_facture").agg(
        F.min_by("first", place).alias("first"), F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("montant"), F.lit(0)).cast(TOTAL).alias("montant"))
    date = french_date(F.col("first.date"))
    return found.select("num_facture", date.alias("date"), "first.fournisseur", "n_lines", "montant", month_key(date).alias("mois"),
                        F.coalesce(month_key(date), F.lit("undated")).alias("month"))


def update_journal(dumps: DataFrame, root: str) -> None:
    """Bring the journal under ``root`` up to date with newly arrived ``dumps``. Older versions and copies change nothing."""
    spark = dumps.sparkSession
    arrived = _staged(invoice_parts(dumps).withColumn("bucket", _bucket("path")))
    buckets = _values(arrived, "bucket")
    known = _stored(spark, f"{root}/dumps", PART).where(F.col("bucket").isin(buckets) & F.col("path").isNotNull())
    versions = known.groupBy("path").agg(F.max("modified").alias("known"))
    fresh = _staged(arrived.join(versions, "path", "left").where("known IS NULL OR modified > known").drop("known"))
    if fresh.isEmpty():
        return
    replaced = known.join(fresh.select("path").distinct(), "path", "left_semi")
    touched = _staged(replaced.select("num_facture").union(fresh.select("num_facture")).where("num_facture IS NOT NULL").distinct())

    owners = _values(touched, _bucket("num_facture"))
    held = (_stored(spark, f"{root}/invoices", PART).where(F.col("bucket").isin(owners) & F.col("num_facture").isNotNull()))
    updated = _staged(held.join(fresh.select("path").distinct(), "path", "left_anti").unionByName(
        fresh.where("num_facture IS NOT NULL").withColumn("bucket", _bucket("num_facture"))))
    before, after = (_staged(journal_entries(parts.join(touched, "num_facture", "left_semi"))) for parts in (held, updated))
    months = _values(before.exceptAll(after).union(after.exceptAll(before)), "month")
    if months:
        kept = (_stored(spark, f"{root}/journal", ENTRY).where(F.col("month").isin(months) & F.col("num_facture").isNotNull())
                .join(touched, "num_facture", "left_anti"))
        _replace(_staged(kept.unionByName(after.where(F.col("month").isin(months)))), f"{root}/journal", "month", months)
    if owners:
        _replace(updated, f"{root}/invoices", "bucket", owners)
    unchanged = known.join(fresh.select("path").distinct(), "path", "left_anti")
    _replace(_staged(unchanged.unionByName(fresh)), f"{root}/dumps", "bucket", buckets)


def keep_purchase_journal(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True):
    """Update the journal under ``root`` with every batch of dumps."""
    writer = (stream.writeStream.foreachBatch(lambda batch, _: update_journal(batch, root))
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, available_now)


def purchase_journal(spark: SparkSession, root: str) -> DataFrame:
    """``mois, num_facture, date, fournisseur, n_lines, montant`` of every invoice."""
    return (_stored(spark, f"{root}/journal", ENTRY).where("num_facture IS NOT NULL")
            .select("mois", "num_facture", "date", "fournisseur", "n_lines", "montant"))
