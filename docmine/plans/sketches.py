"""Approximate purchase figures for tables too large for exact answers to be worth it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.functions.dates import iso_date, month_key
from docmine.functions.numbers import MONEY, parse_amount
from docmine.operators import sketches
from docmine.sources.tables import read_table


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of line amounts, and their count."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    amounts = lines.select(parse_amount("montant", MONEY).alias("m")).where(F.col("m").isNotNull())
    q = sketches.approx_quantiles(F.col("m"), [0.5, 0.9, 0.99])
    return (amounts.agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select(*[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
                    "n"))


def approx_monthly_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct invoices with lines per invoice month (null month: undated).

    Line invoice numbers are made distinct map-side first, then meet the headers; each
    month's sketch merges partial sketches, so a month holding most invoices is no hot spot.
    """
    lines = read_table(spark, tables_dir, "purchase_lines")
    headers = read_table(spark, tables_dir, "invoice_headers")
    used = lines.select("num_facture").where(F.col("num_facture").isNotNull()).distinct()
    h = headers.where(F.col("num_facture").isNotNull()).select("num_facture", "date")
    months = used.join(h, "num_facture", "left").select(month_key(iso_date("date")).alias("mois"), "num_facture")
    return (months.groupBy("mois")
            .agg(sketches.approx_distinct_count(F.col("num_facture")).alias("n_invoices_approx"))
            .orderBy(F.asc_nulls_last("mois")))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions on at least 1% of purchase lines, with approximate line counts."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    return sketches.heavy_hitters(lines, "designation", support=0.01)
