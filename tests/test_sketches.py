from decimal import Decimal

from pyspark.sql import functions as F

from docmine.operators import sketches
from docmine.plans import sketches as plans
from tests.compare import duck

NUM = "CASE WHEN regexp_full_match(trim(montant), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(montant) AS DECIMAL(18,3)) END"


def test_quantiles_have_rank_within_one_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        r = plans.approx_line_amount_quantiles(spark, folder).first()
        values = sorted(Decimal(str(v[0])) for v in duck(folder).execute(
            f"SELECT {NUM} FROM purchase_lines WHERE {NUM} IS NOT NULL").fetchall())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, v)


def test_monthly_distinct_counts_exact_when_small(spark, data_root):
    folder = f"{data_root}/odd"
    exact = dict(duck(folder).execute("""
        SELECT strftime(CASE WHEN regexp_full_match(trim(h.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN TRY_CAST(trim(h.date) AS DATE) END, '%Y-%m') AS mois,
               COUNT(DISTINCT l.num_facture)
        FROM purchase_lines l LEFT JOIN invoice_headers h ON l.num_facture = h.num_facture
        GROUP BY 1""").fetchall())
    got = {r.mois: r.n_invoices_approx for r in plans.approx_monthly_invoice_count(spark, folder).collect()}
    assert got == exact


def test_theta_count_within_five_percent_when_large(spark):
    df = spark.range(200000).select((F.col("id") % 50000).cast("string").alias("v"))
    est = df.agg(sketches.approx_distinct_count(F.col("v"))).first()[0]
    assert abs(est - 50000) <= 0.05 * 50000


def test_heavy_hitters_bounds(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        counts = dict(duck(folder).execute(
            "SELECT designation, COUNT(*) FROM purchase_lines WHERE designation IS NOT NULL GROUP BY 1").fetchall())
        n = sum(counts.values())
        got = {r.designation: r.count_approx for r in plans.approx_top_products(spark, folder).collect()}
        for d, c in counts.items():
            if c >= 0.01 * n:
                assert d in got, d
            if c < 0.005 * n:
                assert d not in got, d
        for d, c in got.items():
            assert abs(c - counts[d]) <= 0.005 * n


def test_heavy_hitters_with_many_partitions_and_a_hot_value(spark):
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, ["designation"]).repartition(13)
    got = {r.designation: r.count_approx for r in sketches.heavy_hitters(df, "designation", 0.01).collect()}
    n = 9000
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.005 * n
    assert all(k == "hot" or abs(v - 6000 / 700) <= 0.005 * n for k, v in got.items())
