"""Purchase dashboard jobs over the curated purchase tables.

Each ``*_SQL`` constant is DuckDB SQL stating the same result over the tables registered
as views under their names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmine.operators import dashboard as dash
from docmine.operators import purchase_model as pm
from docmine.sources.tables import read_table


def _lines(spark, d):
    return read_table(spark, d, "purchase_lines")


def _headers(spark, d):
    return read_table(spark, d, "invoice_headers")


def _suppliers(spark, d):
    return read_table(spark, d, "supplier_contacts")


def spend_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total purchase amount per supplier known to the directory, largest first."""
    return dash.spend_by_supplier(_lines(spark, tables_dir), _headers(spark, tables_dir),
                                  _suppliers(spark, tables_dir))


def headline_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice count, total spend and average spend per invoice with lines."""
    return dash.headline_figures(_lines(spark, tables_dir), _headers(spark, tables_dir))


def vat_rate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of purchase lines per VAT label."""
    return dash.vat_rate_mix(_lines(spark, tables_dir))


def supplier_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount per supplier named on the invoice and its share of attributed spend."""
    return dash.supplier_spend_share(_lines(spark, tables_dir), _headers(spark, tables_dir))


def invoices_per_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice header rows per supplier name."""
    return dash.invoices_per_supplier(_headers(spark, tables_dir))


def monthly_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, invoices with lines and quantity per invoice month."""
    return dash.monthly_purchases(_lines(spark, tables_dir), _headers(spark, tables_dir))


def supplier_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and line count per supplier and invoice month."""
    return dash.supplier_monthly_spend(_lines(spark, tables_dir), _headers(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five descriptions with the largest quantity bought."""
    return dash.top_products_by_quantity(_lines(spark, tables_dir))


def top_products_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five descriptions with the largest purchase amount."""
    return dash.top_products_by_amount(_lines(spark, tables_dir))


def purchase_model_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines joined to invoice header and supplier directory entry, as stored."""
    return pm.join_purchase_model(_lines(spark, tables_dir), _headers(spark, tables_dir),
                                  _suppliers(spark, tables_dir))


def purchase_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its invoice's supplier and date; orphan lines survive."""
    return pm.enrich_lines(_lines(spark, tables_dir), _headers(spark, tables_dir))


def typed_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with declared types."""
    return pm.typed_purchase_lines(_lines(spark, tables_dir))


def typed_invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice headers with a real date beside the raw text."""
    return pm.typed_invoice_headers(_headers(spark, tables_dir))


# --- DuckDB statements of the same results -------------------------------------------

# A number: the space-trimmed text when it is an optional '-', digits, optionally '.' digits.
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
        "THEN TRY_CAST(trim({c}) AS DECIMAL(18,3)) END")
# A date: the trimmed text when it is a real yyyy-MM-dd calendar date.
_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST(trim({c}) AS DATE) END")


def _num(c: str) -> str:
    return _NUM.format(c=c)


def _date(c: str) -> str:
    return _DATE.format(c=c)


SPEND_BY_SUPPLIER_SQL = f"""
SELECT s.fournisseur, CAST(COALESCE(SUM({_num('l.montant')}), 0) AS DECIMAL(38,3)) AS montant
FROM purchase_lines l
JOIN invoice_headers h ON l.num_facture = h.num_facture
JOIN supplier_contacts s ON h.fournisseur = s.fournisseur
GROUP BY s.fournisseur
ORDER BY montant DESC, s.fournisseur ASC
"""

HEADLINE_FIGURES_SQL = f"""
WITH inv AS (
  SELECT num_facture, SUM({_num('montant')}) AS s FROM purchase_lines GROUP BY num_facture
)
SELECT
  (SELECT COUNT(DISTINCT num_facture) FROM invoice_headers) AS invoice_count,
  (SELECT CAST(COALESCE(SUM({_num('montant')}), 0) AS DECIMAL(38,3)) FROM purchase_lines) AS total_spend,
  (SELECT AVG(CAST(COALESCE(s, 0) AS DOUBLE)) FROM inv WHERE num_facture IS NOT NULL) AS average_invoice
"""

VAT_RATE_MIX_SQL = """
SELECT tva, COUNT(*) AS n_lines,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM purchase_lines WHERE tva IS NOT NULL
GROUP BY tva ORDER BY n_lines DESC, tva ASC
"""

SUPPLIER_SPEND_SHARE_SQL = f"""
WITH per AS (
  SELECT h.fournisseur, CAST(COALESCE(SUM({_num('l.montant')}), 0) AS DECIMAL(38,3)) AS montant
  FROM purchase_lines l LEFT JOIN invoice_headers h ON l.num_facture = h.num_facture
  WHERE h.fournisseur IS NOT NULL
  GROUP BY h.fournisseur
)
SELECT fournisseur, montant,
       CASE WHEN SUM(montant) OVER () <> 0
            THEN 100.0 * CAST(montant AS DOUBLE) / CAST(SUM(montant) OVER () AS DOUBLE) END AS pct
FROM per ORDER BY montant DESC, fournisseur
"""

INVOICES_PER_SUPPLIER_SQL = """
SELECT fournisseur, COUNT(*) AS n FROM invoice_headers
WHERE fournisseur IS NOT NULL GROUP BY fournisseur ORDER BY n DESC, fournisseur
"""

MONTHLY_PURCHASES_SQL = f"""
SELECT strftime({_date('h.date')}, '%Y-%m') AS mois,
       CAST(COALESCE(SUM({_num('l.montant')}), 0) AS DECIMAL(38,3)) AS montant,
       COUNT(DISTINCT l.num_facture) AS n_invoices,
       CAST(COALESCE(SUM({_num('l.qte')}), 0) AS DECIMAL(38,3)) AS qte
FROM purchase_lines l LEFT JOIN invoice_headers h ON l.num_facture = h.num_facture
GROUP BY 1 ORDER BY mois ASC NULLS LAST
"""

SUPPLIER_MONTHLY_SPEND_SQL = f"""
SELECT h.fournisseur, strftime({_date('h.date')}, '%Y-%m') AS mois,
       CAST(COALESCE(SUM({_num('l.montant')}), 0) AS DECIMAL(38,3)) AS montant,
       COUNT(*) AS n_lines
FROM purchase_lines l JOIN invoice_headers h ON l.num_facture = h.num_facture
WHERE h.fournisseur IS NOT NULL AND {_date('h.date')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT designation, CAST(COALESCE(SUM({_num('qte')}), 0) AS DECIMAL(38,3)) AS qte
FROM purchase_lines WHERE designation IS NOT NULL
GROUP BY designation ORDER BY qte DESC, designation ASC LIMIT 5
"""

TOP_PRODUCTS_BY_AMOUNT_SQL = f"""
SELECT designation, CAST(COALESCE(SUM({_num('montant')}), 0) AS DECIMAL(38,3)) AS montant
FROM purchase_lines WHERE designation IS NOT NULL
GROUP BY designation ORDER BY montant DESC, designation ASC LIMIT 5
"""

PURCHASE_MODEL_JOINED_SQL = """
SELECT l.id, l.num_facture, l.ref, l.designation, l.qte, l.prix_unit, l.montant, l.tva,
       h.date, h.code_client, h.fournisseur, s.adresse_f, s.tel_fournisseur, s.fax_fournisseur
FROM purchase_lines l
JOIN invoice_headers h ON l.num_facture = h.num_facture
JOIN supplier_contacts s ON h.fournisseur = s.fournisseur
"""

PURCHASE_LINES_ENRICHED_SQL = """
SELECT l.id, l.num_facture, l.ref, l.designation, l.qte, l.prix_unit, l.montant, l.tva,
       h.date, h.code_client, h.fournisseur
FROM purchase_lines l LEFT JOIN invoice_headers h ON l.num_facture = h.num_facture
"""

TYPED_PURCHASE_LINES_SQL = f"""
SELECT id, num_facture, ref, designation,
       CASE WHEN regexp_full_match(trim(qte), '-?[0-9]+') THEN TRY_CAST(trim(qte) AS INTEGER) END AS qte,
       {_num('prix_unit')} AS prix_unit, {_num('montant')} AS montant, tva
FROM purchase_lines
"""

TYPED_INVOICE_HEADERS_SQL = f"""
SELECT num_facture, {_date('date')} AS date, date AS date_raw, code_client, fournisseur
FROM invoice_headers
"""
