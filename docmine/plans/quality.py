"""Data-quality jobs over the curated purchase tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.operators import graph, quality
from docmine.operators.profile import profile_columns
from docmine.session import fresh_path
from docmine.sinks.files import write_csv
from docmine.sources.files import scan_csv
from docmine.sources.tables import read_table

CSV_TABLES = ("student_records", "purchase_lines", "invoice_headers", "supplier_contacts")


def _t(spark, d, name):
    return read_table(spark, d, name)


def profile_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing and distinct values of each column of the CSV tables, read from CSV files
    that are written to a new folder first."""
    folder, profiles = fresh_path(spark, "profiled"), []
    for table in CSV_TABLES:
        write_csv(_t(spark, tables_dir, table), f"{folder}/{table}")
        found = profile_columns(scan_csv(spark, f"{folder}/{table}"))
        profiles.append(found.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.union, profiles)


def orphan_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines whose invoice number has no header."""
    return quality.orphan_purchase_lines(_t(spark, tables_dir, "purchase_lines"),
                                         _t(spark, tables_dir, "invoice_headers"))


def invoices_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers with a header but no purchase line."""
    return quality.invoices_without_lines(_t(spark, tables_dir, "invoice_headers"),
                                          _t(spark, tables_dir, "purchase_lines"))


def conflicting_invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers whose header rows disagree."""
    return quality.conflicting_invoice_headers(_t(spark, tables_dir, "invoice_headers"))


def duplicate_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines entered more than once under different ids."""
    return quality.duplicate_purchase_lines(_t(spark, tables_dir, "purchase_lines"))


def supplier_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names differing only in case, spacing or Unicode form."""
    return quality.supplier_name_variants(_t(spark, tables_dir, "invoice_headers"),
                                          _t(spark, tables_dir, "supplier_contacts"))


def product_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product references described under more than one spelling."""
    return quality.product_spellings(_t(spark, tables_dir, "purchase_lines"))


def supplier_directory_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers on the OCR invoices that the directory lacks or holds other contacts for."""
    from docmine.operators import invoice_lines, purchase_model

    extracted = purchase_model.derive_supplier_dimension(
        invoice_lines.extract_invoice_lines(_t(spark, tables_dir, "invoice_dumps")))
    return quality.supplier_directory_drift(extracted, _t(spark, tables_dir, "supplier_contacts"))


def product_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of references and descriptions linked through shared lines."""
    return graph.product_name_clusters(_t(spark, tables_dir, "purchase_lines"))


ORPHAN_PURCHASE_LINES_SQL = """
SELECT l.id, l.num_facture FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM invoice_headers h WHERE h.num_facture = l.num_facture)
"""

INVOICES_WITHOUT_LINES_SQL = """
SELECT h.num_facture, COUNT(*) AS n_headers FROM invoice_headers h
WHERE h.num_facture IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.num_facture = h.num_facture)
GROUP BY h.num_facture
"""

CONFLICTING_INVOICE_HEADERS_SQL = """
WITH v AS (
  SELECT num_facture, date, code_client, fournisseur, COUNT(*) AS n
  FROM invoice_headers WHERE num_facture IS NOT NULL GROUP BY ALL
)
SELECT num_facture, SUM(n)::BIGINT AS n_rows, COUNT(*) AS n_versions
FROM v GROUP BY num_facture HAVING COUNT(*) >= 2
"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT num_facture, COUNT(*) AS n, list_sort(list(id)) AS ids
FROM purchase_lines
GROUP BY num_facture, ref, designation, qte, prix_unit, montant, tva
HAVING COUNT(*) >= 2
"""

SUPPLIER_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT fournisseur FROM invoice_headers WHERE fournisseur IS NOT NULL
  UNION SELECT fournisseur FROM supplier_contacts WHERE fournisseur IS NOT NULL
), k AS (
  SELECT regexp_replace(trim(regexp_replace(lower(nfc_normalize(fournisseur)), '\\s+', ' ', 'g')), '^ | $', '', 'g') AS name_key,
         fournisseur FROM n
)
SELECT name_key, list_sort(list(fournisseur)) AS variants
FROM k GROUP BY name_key HAVING COUNT(*) >= 2
"""

PRODUCT_SPELLINGS_SQL = """
SELECT ref, COUNT(DISTINCT designation) AS n_spellings, list_sort(list(DISTINCT designation)) AS spellings
FROM purchase_lines WHERE ref IS NOT NULL AND designation IS NOT NULL
GROUP BY ref HAVING COUNT(DISTINCT designation) >= 2
"""
