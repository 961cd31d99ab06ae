"""Purchase dashboard figures: spend by supplier, month and product, VAT mix, headlines.

Amounts are summed as printed (some include tax, credit lines are negative) and never
recomputed from quantity and price. A group whose amounts are all null sums to 0.
Shares are computed with a window over already-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmine.functions.dates import iso_date, month_key
from docmine.functions.numbers import TOTAL, parse_amount, total
from docmine.operators.purchase_model import directory_multiplicity, invoice_sums

AMOUNT_SUM = "decimal(28,3)"


def _amount_sums(lines: DataFrame, with_qte: bool = False) -> DataFrame:
    measures = {"montant": parse_amount("montant", AMOUNT_SUM)}
    if with_qte:
        measures["qte"] = parse_amount("qte", AMOUNT_SUM)
    return invoice_sums(lines, measures)


def _headers(headers: DataFrame, *cols: str) -> DataFrame:
    return headers.where(F.col("num_facture").isNotNull()).select("num_facture", *cols)


def spend_by_supplier(lines: DataFrame, headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Total amount per supplier reached through header and directory, largest first.

    Per-invoice sums are joined to header rows, then to the per-name count of directory
    rows (a small table, broadcast by the planner when its measured size allows), so
    every repeated header or directory row multiplies its lines exactly as a row join would.
    """
    inv = _amount_sums(lines)
    h = _headers(headers, "fournisseur").where(F.col("fournisseur").isNotNull())
    d = directory_multiplicity(suppliers)
    joined = inv.join(h, "num_facture").join(d, "fournisseur")
    out = (joined.groupBy("fournisseur")
           .agg(total(F.col("montant") * F.col("n_entries")).alias("montant")))
    return out.orderBy(F.desc("montant"), F.asc("fournisseur"))


def supplier_spend_share(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Amount per supplier named on the invoice and its percentage of attributed spend."""
    inv = _amount_sums(lines)
    h = _headers(headers, "fournisseur").where(F.col("fournisseur").isNotNull())
    per = inv.join(h, "num_facture").groupBy("fournisseur").agg(total("montant").alias("montant"))
    grand = F.sum("montant").over(Window.partitionBy())
    pct = F.try_divide(F.col("montant").cast("double") * 100.0, grand.cast("double"))
    return (per.withColumn("pct", F.when(grand != 0, pct))
            .orderBy(F.desc("montant"), F.asc("fournisseur")))


def invoices_per_supplier(headers: DataFrame) -> DataFrame:
    """Header rows per supplier name (repeats counted), largest first."""
    return (headers.where(F.col("fournisseur").isNotNull())
            .groupBy("fournisseur").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("fournisseur")))


def headline_figures(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row: invoice count (headers), total spend (lines), mean spend per invoice with lines.

    The two inputs are stacked with ``unionByName`` and aggregated once, instead of
    joining single-row results.
    """
    per_invoice = (lines.groupBy("num_facture")
                   .agg(F.sum(parse_amount("montant", AMOUNT_SUM)).alias("montant")))
    inv = per_invoice.select(
        F.lit(None).cast("string").alias("header_num"),
        F.col("num_facture").alias("line_num"),
        F.col("montant"))
    hdr = _headers(headers).select(
        F.col("num_facture").alias("header_num"),
        F.lit(None).cast("string").alias("line_num"),
        F.lit(None).cast("decimal(38,3)").alias("montant"))
    stacked = inv.unionByName(hdr)
    return stacked.agg(
        F.count_distinct("header_num").alias("invoice_count"),
        total("montant").alias("total_spend"),
        F.avg(F.when(F.col("line_num").isNotNull(), F.coalesce("montant", F.lit(0)))
              .cast("double")).alias("average_invoice"),
    )


def vat_rate_mix(lines: DataFrame) -> DataFrame:
    """Share of lines per VAT label exactly as stored, largest first."""
    per = (lines.where(F.col("tva").isNotNull())
           .groupBy("tva").agg(F.count(F.lit(1)).alias("n_lines")))
    all_lines = F.sum("n_lines").over(Window.partitionBy())
    return (per.withColumn("pct", F.col("n_lines") * 100.0 / all_lines)
            .orderBy(F.desc("n_lines"), F.asc("tva")))


def _line_months(lines: DataFrame, headers: DataFrame, how: str, with_qte: bool) -> DataFrame:
    inv = _amount_sums(lines, with_qte=with_qte)
    h = _headers(headers, "date", "fournisseur")
    joined = inv.join(h, "num_facture", how)
    return joined.withColumn("mois", month_key(iso_date("date")))


def monthly_purchases(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per invoice month: amount, distinct invoices with lines, quantity; undated lines
    form the null month, which sorts last."""
    m = _line_months(lines, headers, "left", with_qte=True)
    return (m.groupBy("mois")
            .agg(total("montant").alias("montant"),
                 F.count_distinct("num_facture").alias("n_invoices"),
                 total("qte").alias("qte"))
            .orderBy(F.asc_nulls_last("mois")))


def supplier_monthly_spend(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Amount and joined line count per (supplier named on the invoice, invoice month)."""
    m = _line_months(lines, headers, "inner", with_qte=False)
    return (m.where(F.col("fournisseur").isNotNull() & F.col("mois").isNotNull())
            .groupBy("fournisseur", "mois")
            .agg(total("montant").alias("montant"), F.sum("n_lines").cast("bigint").alias("n_lines"))
            .orderBy("fournisseur", "mois"))


def top_products(lines: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """The ``k`` descriptions (exact text) with the largest summed ``measure``.

    Partial sums per description are combined map-side before the shuffle, so even the
    hottest product costs one row per task; the top-k is a bounded ordered take.
    """
    per = (lines.where(F.col("designation").isNotNull())
           .groupBy("designation")
           .agg(total(parse_amount(measure, AMOUNT_SUM)).alias(measure)))
    return per.orderBy(F.desc(measure), F.asc("designation")).limit(k)


def top_products_by_quantity(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_products(lines, "qte", k)


def top_products_by_amount(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_products(lines, "montant", k)


__all__ = [
    "TOTAL", "headline_figures", "invoices_per_supplier", "monthly_purchases",
    "spend_by_supplier", "supplier_monthly_spend", "supplier_spend_share",
    "top_products_by_amount", "top_products_by_quantity", "vat_rate_mix",
]
