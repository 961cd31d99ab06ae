from decimal import Decimal

from pyspark.sql import functions as F

from docmine.operators import dumps as dm
from docmine.operators import invoice_lines as il
from docmine.operators import reconciliation as rc
from docmine.operators import recovery

# Invented invoice pages (made up for the tests): the items of every page add up to
# 1 225,000 (one strict line and one with spaced thousands).
ITEMS = "AB-100 CABLE RESEAU 5 M 2 12,500 25,000 19 %\nZX-9 ECRAN 24 POUCES 3 400,000 1 200,000 7 %\n"
PAGES = [
    ("N° VF 24/0001\n" + ITEMS + "Total H. Taxes TND 1 225,000\nNet à Payer 1 300,000\n"),
    ("N° VF 24/0002\n" + ITEMS + "Total H. Taxes TND 1 100,000\nNet à Payer 1 225,000\n"),
    ("N° VF 24/0003\n" + ITEMS + "Total H. Taxes TND 2 225,000\nNet à Payer 2 400,000\n"),
    ("N° VF 24/0004\n" + ITEMS),
    ("N° VF 24/0005\nHonoraires mai 2024\nSoit HT: 1 000,000\n"),
]


def _dumps(spark):
    text = "".join(f"===== inv.pdf - Page {i + 1} =====\n{p}" for i, p in enumerate(PAGES))
    return (spark.createDataFrame([("d.txt", text)], "path string, text string")
            .withColumn("modified", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))


def test_pages_that_do_not_add_up_on_invented_dump(spark):
    got = sorted((r.num_facture, r.status, r.difference, r.n_items)
                 for r in rc.summary_vs_item_totals(_dumps(spark)).collect())
    assert got == [("24/0003", "mismatch", Decimal("-1000.000"), 2),
                   ("24/0004", "no_total", None, 2)]


def _review_by_hand(summaries, totals):
    by_page = {tuple(r[k] for k in dm.PAGE_KEY): r for r in totals}
    out = set()
    for s in summaries:
        t = by_page.get(tuple(s[k] for k in dm.PAGE_KEY))
        if t is None:
            continue
        if t.n_amounts < t.n_items:
            status = "missing_amount"
        elif s.montant is None and s.net_a_payer is None:
            status = "no_total"
        elif t.items_montant in (s.montant, s.net_a_payer):
            continue
        else:
            status = "mismatch"
        out.add((tuple(s[k] for k in dm.PAGE_KEY), status))
    return out


def test_review_pages_match_a_plain_recount(spark, data_root):
    for scale in ("sf0.01", "odd"):
        dumps = spark.read.parquet(f"{data_root}/{scale}/invoice_dumps.parquet")
        summaries = il.extract_invoice_summaries(dumps).collect()
        totals = rc.page_item_totals(recovery.recover_item_lines(dumps).withColumn("summary", F.lit(None))).collect()
        got = {(tuple(r[k] for k in dm.PAGE_KEY), r.status) for r in rc.summary_vs_item_totals(dumps).collect()}
        assert got == _review_by_hand(summaries, totals), scale
