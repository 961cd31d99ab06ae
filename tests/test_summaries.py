"""Every field of the page summaries, on invented invoices."""

import datetime
from decimal import Decimal

import pytest

from docmine.operators.invoice_lines import extract_invoice_summaries

SERVICE = """Fournisseur: Maison Test
Adresse Fournisseur: 7 rue X 1000 Ville
Tél: +216 71 000 111
Fax: 79 000 222
E-mail: a.b@mail.example
Facture N° A24-0001
Date: 06/08/2024

Nettoyage des locaux août 2024

Soit HT: 1 105,500
TVA 19% 210,045
Timbre 1,000
Net à Payer: 1 316,545"""


def summary(spark, text):
    rows = [("a", datetime.datetime(2024, 1, 1), f"\n\n===== x.pdf - Page 1 =====\n{text}")]
    return extract_invoice_summaries(spark.createDataFrame(rows, "path string, modified timestamp_ntz, text string")).first().asDict()


def test_every_field_of_a_service_invoice(spark):
    got = summary(spark, SERVICE)
    assert {k: v for k, v in got.items() if k not in ("path", "modified", "page_index")} == {
        "num_facture": "A24-0001", "fournisseur": "Maison Test", "date": "06/08/2024", "adresse_fournisseur": "7 rue X 1000 Ville",
        "telephone": "+216 71 000 111", "fax": "79 000 222", "email": "a.b@mail.example", "produit": "Nettoyage des locaux août 2024",
        "montant": Decimal("1105.500"), "tva": Decimal("210.045"), "net_a_payer": Decimal("1316.545")}


@pytest.mark.parametrize("line, field, value", [
    ("Email : x.y@mail.example", "email", "x.y@mail.example"), ("e-mail x@mail.example.", "email", "x@mail.example"),
    ("EMAIL: x@mail.example", "email", "x@mail.example"), ("N° téléphone : 71 000 111", "telephone", "71 000 111"),
    ("N° télécopie 79 000 222", "fax", "79 000 222"), ("N° VF 23/0683", "num_facture", "23/0683"), ("date 18. avril 2023", "date", "18. avril 2023"),
    ("Total TVA 163,085", "tva", Decimal("163.085")), ("NET A PAYER 2 030,000", "net_a_payer", Decimal("2030.000")),
    ("TOTAL À PAYER : 12.5", "net_a_payer", Decimal("12.500")), ("Total H. Taxes 7,000", "montant", Decimal("7.000")),
    ("Adresse : 1 rue Y", "adresse_fournisseur", "1 rue Y"), ("Fournisseur Z", "fournisseur", "Z")])
def test_labels_in_other_spellings(spark, line, field, value):
    got = summary(spark, f"A16 rue\n{line}\nrest")
    assert got[field] == value
    assert [k for k, v in got.items() if v is not None and k not in ("path", "modified", "page_index")] == [field]


def test_a_labelled_line_is_no_product(spark):
    assert summary(spark, "Date: 06/08/2024\nSoit HT: 1,000")["produit"] is None
    assert summary(spark, "Soit HT: 1,000")["produit"] is None
