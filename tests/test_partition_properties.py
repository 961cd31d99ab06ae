"""Results must not depend on how the input is partitioned.

Each property re-partitions a table into a drawn number of partitions (round robin, so
rows land in different tasks and orders) and compares the job's rows with those of the
table as read.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docmine.operators import dashboard, invoice_lines, purchase_model

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    return {t: spark.read.parquet(f"{folder}/{t}.parquet")
            for t in ("invoice_dumps", "scan_lines", "purchase_lines", "invoice_headers", "supplier_contacts")}


@SETTINGS
@given(n=st.integers(min_value=1, max_value=12))
def test_item_lines_and_fact_ids(tables, n):
    dumps = tables["invoice_dumps"]
    lines = invoice_lines.extract_invoice_lines(dumps)
    moved = invoice_lines.extract_invoice_lines(dumps.repartition(n))
    assert _rows(moved) == _rows(lines)
    assert _rows(purchase_model.derive_purchase_facts(moved)) == _rows(purchase_model.derive_purchase_facts(lines))


@SETTINGS
@given(n=st.integers(min_value=1, max_value=12))
def test_spend_by_supplier(tables, n):
    lines, headers, suppliers = tables["purchase_lines"], tables["invoice_headers"], tables["supplier_contacts"]
    want = _rows(dashboard.spend_by_supplier(lines, headers, suppliers))
    got = _rows(dashboard.spend_by_supplier(lines.repartition(n), headers.repartition(n), suppliers.repartition(n)))
    assert got == want
