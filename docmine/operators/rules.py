"""Field rules for invoice layouts, kept as data so a new layout needs no new code.

A rule names an output field, an optional case-sensitive guard substring, a pattern whose
first group is the value, how matches combine down a page (``latest`` match at or above
the line, or the page's ``first`` match) and whether the value is stripped. Matching is
per line and unanchored.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FieldRule:
    name: str
    pattern: str
    mode: str = "latest"
    guard: str | None = None
    strip: bool = False
    group: int = 1


# Header fields shared by both item-line layouts.
NUM_FACTURE = FieldRule("num_facture", r"N° VF\s*([A-Z]*\d+/\d+|[A-Z]+\d+|\d+/\d+)")
DATE = FieldRule("date", r"Date\s+(\d{1,2}\.?\s*\p{L}+\s*\d{4})", guard="Date")
CODE_CLIENT = FieldRule("code_client", r"Code Client\s+([A-Z0-9]+)")

# Supplier layout: who issued the invoice and how to reach them.
SUPPLIER_RULES = [
    NUM_FACTURE,
    FieldRule("fournisseur", r"Fournisseur[:\s]+(.+)", mode="first", strip=True),
    DATE,
    CODE_CLIENT,
    FieldRule("tel_fournisseur", r"N° téléphone\s*[:\-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})"),
    FieldRule("adresse_F", r"Adresse\s*[:\-]?\s*(.+)", strip=True),
    FieldRule("fax_fournisseur", r"Fax\s*[:\-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})"),
]

# Client layout: who was billed.
CLIENT_RULES = [
    NUM_FACTURE,
    DATE,
    CODE_CLIENT,
    FieldRule("nom_client", r"Nom Client\s*:?\s*(.*)", strip=True),
    FieldRule("adresse", r"Adresse\s*[:\-]?\s*(.+)", strip=True),
    FieldRule("mat_fiscal", r"Mat\. Fiscal\s*:?\s*(\S+)"),
]

# An item line: reference, shortest description, quantity, unit price, amount, VAT rate.
ITEM_PATTERN = r"([A-Z0-9-]+)\s+(.+?)\s+(\d+)\s+([\d.,]+)\s+([\d.,]+)\s+(\d+ ?%)"

# Summary layout (one row per page): each field keeps its first match on the page.
# Labels are required and matched in any case; amounts may use spaced thousands.
_AMOUNT = r"(\d{1,3}(?: \d{3})+(?:[.,]\d+)?|\d+(?:[.,]\d+)?)"
SUMMARY_RULES = [
    FieldRule("num_facture", r"(?:N° VF|Facture N°|Facture)\s*:?\s*([A-Z]*[-]?\d+(?:[-/]\d+)*|[A-Z]+-\d+(?:-\d+)*)", mode="first"),
    FieldRule("fournisseur", r"^\s*Fournisseur[:\s]+(.+)", mode="first", strip=True),
    FieldRule("date", r"(?iU)Date\s*[:\-]?\s*(\d{1,2}\.?\s*\p{L}+\s*\d{4}|\d{2}[-/.]\d{2}[-/.]\d{4})", mode="first"),
    FieldRule("adresse_fournisseur", r"(?i)Adresse(?: Fournisseur)?\s*[:\-]?\s*(.+)", mode="first", strip=True),
    FieldRule("telephone", r"(?iU)(?:T[ée]l[ée]?(?:phone)?|N° t[ée]l[ée]phone)[.:\- ]+([+\d][\d\s()/.+]*\d)", mode="first", strip=True),
    FieldRule("fax", r"(?i)(?:Fax|N° t[ée]l[ée]copie)[:\- ]+(\d[\d\s()]*\d)", mode="first", strip=True),
    FieldRule("email", r"(?i)\be-?mail\W*([^\s@:]+@[^\s@,;]*\w)", mode="first"),
    FieldRule("montant", r"(?i)(?:Soit HT|Total H\. ?Taxes(?: TND)?|Montant|Total TTC)\s*:?\s*" + _AMOUNT, mode="first"),
    FieldRule("tva", r"(?i)(?:Total TVA|TVA\s+\d+\s*%)\s*:?\s*" + _AMOUNT, mode="first"),
    FieldRule("net_a_payer", r"(?i)(?:Net [àa] Payer|TOTAL [ÀA] PAYER)\s*:?\s*" + _AMOUNT, mode="first"),
]
# A service invoice prints what was bought on the line above its amount before tax, without a label.
BELOW_PRODUCT = r"(?i)^\s*Soit HT\b"
