"""Reconciling invoice pages: printed totals against the item lines read from them.

An OCR error in an amount (a dropped or misread digit, a lost thousands group) shows up
as a page whose item lines no longer add up to what the page prints. Item amounts are
printed before tax on some invoices and with tax on others, so a page reconciles when
its item total equals either the printed total before tax (``montant``) or the amount
due (``net_a_payer``).

Both are read from the page's own row: its summary is carried beside its item lines (strict and
recovered), which are then summed per page. Dumps are read once, and the pages are dealt out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.functions.numbers import TOTAL
from docmine.operators.dumps import PAGE_KEY, distinct_pages
from docmine.operators.invoice_lines import page_summaries
from docmine.operators.recovery import recover_page_lines

REVIEW_COLUMNS = [*PAGE_KEY, "num_facture", "fournisseur", "n_items", "items_montant",
                  "montant", "net_a_payer", "difference", "status"]


def page_item_totals(candidates: DataFrame) -> DataFrame:
    """``(page key, summary, n_items, n_amounts, items_montant)`` over strict and recovered lines.

    Rejected candidates are left out inside the aggregates rather than by a filter in
    front of them: a filter on ``status`` would be pushed below the projection that
    computes it and repeat the whole recovery of every line.
    """
    kept = F.col("status") != "rejected"
    return (candidates.groupBy(*PAGE_KEY)
            .agg(F.first("summary").alias("summary"), F.count_if(kept).alias("n_items"),
                 F.count_if(kept & F.col("montant").isNotNull()).alias("n_amounts"),
                 F.sum(F.when(kept, F.col("montant"))).cast(TOTAL).alias("items_montant"))
            .where(F.col("n_items") > 0))


def review_pages(item_totals: DataFrame) -> DataFrame:
    """Pages with item lines whose total does not reconcile with the printed figures.

    ``status`` is ``missing_amount`` when an item line has no readable amount,
    ``no_total`` when the page prints neither total, and ``mismatch`` when the item total
    equals neither. ``difference`` is the item total minus the printed total before tax
    (or minus the amount due when only that is printed).
    """
    j = item_totals.select("*", "summary.*")
    items, ht, due = F.col("items_montant"), F.col("montant"), F.col("net_a_payer")
    status = (F.when(F.col("n_amounts") < F.col("n_items"), F.lit("missing_amount"))
              .when(ht.isNull() & due.isNull(), F.lit("no_total"))
              .when(F.coalesce(items == ht, F.lit(False)) | F.coalesce(items == due, F.lit(False)), F.lit(None))
              .otherwise(F.lit("mismatch")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .withColumn("difference", (items - F.coalesce(ht, due)).cast(TOTAL))
            .select(*REVIEW_COLUMNS))


def summary_vs_item_totals(dumps: DataFrame) -> DataFrame:
    """Invoice pages of ``dumps`` whose printed totals and item lines disagree."""
    pages = distinct_pages(dumps)
    summary = F.struct(*[F.col(c) for c in ("num_facture", "fournisseur", "montant", "net_a_payer")]).alias("summary")
    carried = page_summaries(pages, ("body",)).select(*PAGE_KEY, "body", summary)
    return review_pages(page_item_totals(recover_page_lines(carried, ("summary",))))
