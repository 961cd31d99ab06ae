"""Data-quality checks on the curated purchase tables.

Each check is a grouping or an anti join written so that hot keys are combined map-side:
groupings on many columns first collapse repeats before the shuffle, and anti joins
shuffle only distinct keys.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docmine.functions.text import collapse_spaces


def orphan_purchase_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose invoice number (exact text) has no header row."""
    known = headers.select("num_facture").where(F.col("num_facture").isNotNull()).distinct()
    return lines.join(known, "num_facture", "left_anti").select("id", "num_facture")


def invoices_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header invoice numbers no line refers to, with their number of header rows."""
    used = lines.select("num_facture").where(F.col("num_facture").isNotNull()).distinct()
    per = (headers.where(F.col("num_facture").isNotNull())
           .groupBy("num_facture").agg(F.count(F.lit(1)).alias("n_headers")))
    return per.join(used, "num_facture", "left_anti")


def conflicting_invoice_headers(headers: DataFrame) -> DataFrame:
    """Invoice numbers with two or more distinct header rows (nulls equal to each other)."""
    versions = (headers.where(F.col("num_facture").isNotNull())
                .groupBy("num_facture", "date", "code_client", "fournisseur")
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("num_facture")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def duplicate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but ``id``: shared invoice, size, sorted ids."""
    rest = [c for c in lines.columns if c != "id"]
    groups = (lines.groupBy(*rest)
              .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
              .where(F.col("n") >= 2))
    return groups.select("num_facture", "n", "ids")


def product_spellings(lines: DataFrame) -> DataFrame:
    """References described under two or more distinct descriptions (exact text)."""
    pairs = (lines.where(F.col("ref").isNotNull() & F.col("designation").isNotNull())
             .select("ref", "designation").distinct())
    return (pairs.groupBy("ref")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("designation")).alias("spellings"))
            .where(F.col("n_spellings") >= 2))


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, outer white space removed, inner runs as one space."""
    return names.map(lambda s: None if s is None else
                     " ".join(unicodedata.normalize("NFC", s).lower().split()))


def supplier_name_variants(*name_columns: DataFrame) -> DataFrame:
    """Normal forms carried by two or more distinct raw supplier names.

    Raw names are made distinct before the (Python) normal form runs, so it touches each
    spelling once, however many invoices carry it.
    """
    names = None
    for df in name_columns:
        n = df.select("fournisseur").where(F.col("fournisseur").isNotNull())
        names = n if names is None else names.unionByName(n)
    distinct = names.distinct()
    keyed = distinct.select(name_key("fournisseur").alias("name_key"), "fournisseur")
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_list("fournisseur")).alias("variants"))
            .where(F.size("variants") >= 2))


CONTACT_FIELDS = ["adresse_f", "tel_fournisseur", "fax_fournisseur"]


def supplier_directory_drift(extracted: DataFrame, directory: DataFrame) -> DataFrame:
    """Suppliers read from invoices whose directory entry is missing or disagrees.

    ``extracted`` has one row per supplier name with the contacts printed on its
    invoices (``adresse_f, tel_fournisseur, fax_fournisseur``); ``directory`` is the
    supplier directory in the same shape, repeated rows allowed. Names meet on their
    normal form (``name_key``) and contacts compare with white space collapsed. A contact
    printed on the invoices differs when no directory entry of the name holds it (an
    entry without it included); one the invoices do not show is no evidence either way.

    ``status`` is ``missing`` (no directory entry), ``contacts_differ`` (``differing``
    lists the contacts no entry holds) or ``name_differs`` (contacts agree, but no entry
    spells the name exactly as the invoices do). The directory is first reduced to one
    row per spelling (a set of distinct entries, combined map-side), the Python normal
    form runs on those distinct spellings only, and the spellings of one normal form are
    merged, so the join is one row to one row however often the directory repeats a
    supplier.
    """
    def norm(c):
        return collapse_spaces(F.col(c))

    per_spelling = (directory.where(F.col("fournisseur").isNotNull())
                    .groupBy("fournisseur")
                    .agg(F.collect_set(F.struct(F.col("fournisseur").alias("name"),
                                                *[norm(c).alias(c) for c in CONTACT_FIELDS])).alias("e")))
    entries = (per_spelling.select(name_key("fournisseur").alias("name_key"), "e")
               .groupBy("name_key").agg(F.flatten(F.collect_list("e")).alias("entries")))
    ours = (extracted.where(F.col("fournisseur").isNotNull())
            .select("fournisseur", *CONTACT_FIELDS, name_key("fournisseur").alias("name_key"),
                    *[norm(c).alias(f"_{c}") for c in CONTACT_FIELDS]))
    j = ours.join(entries, "name_key", "left")
    def held(c):
        return lambda e: e[c].eqNullSafe(F.col(f"_{c}"))

    differing = F.filter(F.array(*[
        F.when(F.col(f"_{c}").isNotNull() & ~F.exists("entries", held(c)), F.lit(c))
        for c in CONTACT_FIELDS]), lambda x: x.isNotNull())
    exact = F.exists("entries", lambda e: e["name"] == F.col("fournisseur"))
    status = (F.when(F.col("entries").isNull(), F.lit("missing"))
              .when(F.size(differing) > 0, F.lit("contacts_differ"))
              .when(~exact, F.lit("name_differs")))
    return (j.select("fournisseur", status.alias("status"),
                     F.when(F.col("entries").isNotNull(), differing).alias("differing"),
                     F.array_sort(F.array_distinct(F.transform("entries", lambda e: e["name"]))).alias("directory_names"),
                     *CONTACT_FIELDS)
            .where(F.col("status").isNotNull()))
