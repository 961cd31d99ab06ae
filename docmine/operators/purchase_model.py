"""The purchase model: lines (achat) N:1 invoices (facture) N:1 suppliers (fournisseur).

Curated tables arrive with every column as text. Typing happens once, at load, with the
null-on-failure parsers of ``docmine.functions``; joins compare key text exactly, and a
null key never joins (plain Spark equi-join semantics).

Join plans are written for skewed, large inputs: the line table is the biggest, so line
measures are first summed per invoice number (partial aggregation before the shuffle) and
only those per-invoice sums meet the header table. Repeated header or directory rows
multiply a line, as the model says, which the per-invoice sums honour by joining every
matching row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmine.functions.dates import iso_date
from docmine.functions.numbers import MONEY, parse_amount, parse_int

LINE_COLUMNS = ["id", "num_facture", "ref", "designation", "qte", "prix_unit", "montant", "tva"]
HEADER_COLUMNS = ["num_facture", "date", "code_client", "fournisseur"]
SUPPLIER_COLUMNS = ["fournisseur", "adresse_f", "tel_fournisseur", "fax_fournisseur"]


def typed_purchase_lines(lines: DataFrame) -> DataFrame:
    """Lines with declared types; unreadable numbers become null and no row is dropped."""
    return lines.select(
        F.col("id").cast("bigint").alias("id"),
        "num_facture", "ref", "designation",
        parse_int("qte").alias("qte"),
        parse_amount("prix_unit", MONEY).alias("prix_unit"),
        parse_amount("montant", MONEY).alias("montant"),
        "tva",
    )


def typed_invoice_headers(headers: DataFrame) -> DataFrame:
    """Headers with a real DATE (ISO text only) and the raw date text beside it."""
    return headers.select(
        "num_facture",
        iso_date("date").alias("date"),
        F.col("date").alias("date_raw"),
        "code_client", "fournisseur",
    )


def invoice_sums(lines: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row per invoice number of the lines: ``measures`` summed, plus ``n_lines``.

    Each measure is a Column over a line; the sums keep null when all inputs are null, so
    later sums can still tell "no amount" from zero.
    """
    aggs = [F.sum(c).alias(name) for name, c in measures.items()]
    return (lines.where(F.col("num_facture").isNotNull())
            .groupBy("num_facture")
            .agg(*aggs, F.count(F.lit(1)).alias("n_lines")))


def join_lines_invoices(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Each line with each header row of its invoice number (left keeps orphan lines)."""
    h = headers.select(*HEADER_COLUMNS)
    return lines.join(h, on="num_facture", how=how)


def join_purchase_model(lines: DataFrame, headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Inner join line -> header -> supplier directory, every matching row kept, as stored."""
    d = suppliers.select(*SUPPLIER_COLUMNS)
    joined = join_lines_invoices(lines, headers, "inner").join(d, on="fournisseur", how="inner")
    return joined.select(*LINE_COLUMNS, "date", "code_client", "fournisseur",
                         "adresse_f", "tel_fournisseur", "fax_fournisseur")


def enrich_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with its invoice's date, client and supplier; orphan lines keep nulls."""
    joined = join_lines_invoices(lines, headers, "left")
    return joined.select(*LINE_COLUMNS, "date", "code_client", "fournisseur")


def directory_multiplicity(suppliers: DataFrame) -> DataFrame:
    """``(fournisseur, n_entries)``: how many directory rows each exact name has."""
    return (suppliers.where(F.col("fournisseur").isNotNull())
            .groupBy("fournisseur").agg(F.count(F.lit(1)).alias("n_entries")))


# --- Building the model from extracted invoice lines ---------------------------------

SOURCE_ORDER = ["path", "modified", "page_index", "line_no"]


def _earliest(*cols: str):
    """The struct of ``cols`` from the row that comes first in source order."""
    return F.min_by(F.struct(*cols), F.struct(*SOURCE_ORDER))


def derive_supplier_dimension(lines: DataFrame) -> DataFrame:
    """One row per supplier name with the contacts of its earliest source line.

    ``min_by`` is combined map-side, so a supplier issuing a large share of invoices
    costs one partial row per task before the shuffle.
    """
    return (lines.where(F.col("fournisseur").isNotNull())
            .groupBy("fournisseur")
            .agg(_earliest("adresse_F", "tel_fournisseur", "fax_fournisseur").alias("c"))
            .select("fournisseur", F.col("c.adresse_F").alias("adresse_f"),
                    F.col("c.tel_fournisseur").alias("tel_fournisseur"),
                    F.col("c.fax_fournisseur").alias("fax_fournisseur")))


def derive_invoice_dimension(lines: DataFrame) -> DataFrame:
    """One row per invoice number: client, supplier and date of its earliest source line.

    The printed French date (``5. février 2024``) becomes a DATE; anything else is null.
    """
    from docmine.functions.dates import french_date

    return (lines.where(F.col("num_facture").isNotNull())
            .groupBy("num_facture")
            .agg(_earliest("date", "code_client", "fournisseur").alias("h"))
            .select("num_facture", french_date(F.col("h.date")).alias("date"),
                    F.col("h.code_client").alias("code_client"),
                    F.col("h.fournisseur").alias("fournisseur")))


# Line ids are file rank * 2^31 + the line's ordinal within its file; a file's text is a
# single string value, so it holds fewer than 2^31 lines.
_FILE_STRIDE = 2 ** 31
# Pages per block of the two-level prefix sum over a file's pages.
_PAGE_BLOCK = 1024


def _page_starts(rows: DataFrame) -> DataFrame:
    """``(path, modified, page_index, page_start)`` for every page holding rows.

    A page spans ``max(line_no)`` ordinals and starts after the spans of the file's
    earlier pages, so ``page_start + line_no`` never repeats within a file and stays below
    the file's line count. The running sum goes in two levels, over blocks of pages per
    file and over pages within a block, so no window holds more than a file's block count
    or one block of pages, however much of the input a single file carries.
    """

    file_key = ["path", "modified"]
    pages = (rows.groupBy(*file_key, "page_index").agg(F.max("line_no").cast("bigint").alias("span"))
             .withColumn("block", F.floor(F.col("page_index") / _PAGE_BLOCK)))
    blocks = pages.groupBy(*file_key, "block").agg(F.sum("span").alias("block_span"))
    before_block = Window.partitionBy(*file_key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = blocks.select(*file_key, "block",
                                 F.coalesce(F.sum("block_span").over(before_block), F.lit(0)).alias("block_start"))
    before_page = (Window.partitionBy(*file_key, "block").orderBy("page_index")
                   .rowsBetween(Window.unboundedPreceding, -1))
    in_block = pages.select(*file_key, "block", "page_index",
                            F.coalesce(F.sum("span").over(before_page), F.lit(0)).alias("in_block"))
    return (in_block.join(block_starts, [*file_key, "block"])
            .select(*file_key, "page_index", (F.col("block_start") + F.col("in_block")).alias("page_start")))


FILE_BINS = 4096


def derive_purchase_facts(lines: DataFrame) -> DataFrame:
    """Purchase fact rows with a stable BIGINT id, one per extracted line with an invoice.

    Files fall into bins by hash and are numbered within them, so no task orders all
    files; a line's ordinal within its file comes from ``_page_starts``.
    Lines meet the per-page table in one join on the page key, so a file holding a large
    share of the lines is spread over its pages. The same input always yields the same
    ids, and repeated item lines stay separate rows.
    """
    rows = lines.where(F.col("num_facture").isNotNull())
    bin_of_file = F.pmod(F.xxhash64("path", "modified"), F.lit(FILE_BINS))
    in_bin = Window.partitionBy("bin").orderBy("path", "modified")
    ranked = (rows.select("path", "modified").distinct().withColumn("bin", bin_of_file)
              .select("path", "modified", ((F.row_number().over(in_bin) - 1) * FILE_BINS + F.col("bin")).alias("file_rank")))
    pages = (_page_starts(rows).join(ranked, ["path", "modified"])
             .select("path", "modified", "page_index",
                     (F.col("file_rank") * F.lit(_FILE_STRIDE) + F.col("page_start")).alias("page_base")))
    with_ids = (rows.join(pages, ["path", "modified", "page_index"])
                .withColumn("id", F.col("page_base") + F.col("line_no")))
    return with_ids.select("id", "num_facture", "ref", "designation", "qte", "prix_unit",
                           "montant", "tva")
