import pytest

from docmine.plans import dashboard as plans
from tests.compare import assert_matches_sql

CASES = [
    ("spend_by_supplier", plans.spend_by_supplier, plans.SPEND_BY_SUPPLIER_SQL, True),
    ("headline_figures", plans.headline_figures, plans.HEADLINE_FIGURES_SQL, False),
    ("vat_rate_mix", plans.vat_rate_mix, plans.VAT_RATE_MIX_SQL, True),
    ("supplier_spend_share", plans.supplier_spend_share, plans.SUPPLIER_SPEND_SHARE_SQL, True),
    ("invoices_per_supplier", plans.invoices_per_supplier, plans.INVOICES_PER_SUPPLIER_SQL, True),
    ("monthly_purchases", plans.monthly_purchases, plans.MONTHLY_PURCHASES_SQL, True),
    ("supplier_monthly_spend", plans.supplier_monthly_spend, plans.SUPPLIER_MONTHLY_SPEND_SQL, True),
    ("top_products_by_quantity", plans.top_products_by_quantity, plans.TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    ("top_products_by_amount", plans.top_products_by_amount, plans.TOP_PRODUCTS_BY_AMOUNT_SQL, True),
    ("purchase_model_joined", plans.purchase_model_joined, plans.PURCHASE_MODEL_JOINED_SQL, False),
    ("purchase_lines_enriched", plans.purchase_lines_enriched, plans.PURCHASE_LINES_ENRICHED_SQL, False),
    ("typed_purchase_lines", plans.typed_purchase_lines, plans.TYPED_PURCHASE_LINES_SQL, False),
    ("typed_invoice_headers", plans.typed_invoice_headers, plans.TYPED_INVOICE_HEADERS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_dashboard_matches_sql(spark, data_root, scale, name, job, sql, ordered):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql, ordered=ordered)
