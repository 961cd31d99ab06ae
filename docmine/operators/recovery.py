"""Recovery of invoice item lines that the strict item pattern misses.

A candidate is a line ending in a VAT rate (``19 %``, ``7%``, maybe followed by a bar)
or a bar-delimited table row. Each candidate gets a status:

- ``strict``: the strict item pattern reads it (values as the strict extractor gives);
- ``recovered``: after removing stray ``!`` and bars stuck to numbers, one of these
  readings applies, tried in order: a bar row ``|ref| description| qty |price| |amount|
  rate|`` (price or rate may be blank); a space row with spaced thousands, where every
  way of splitting price from amount is tried (and for a letter O every digit, the comma and a space) and the reading whose
  quantity x price is nearest the amount wins; a space
  row with one price only (read as the amount, never recomputed);
- ``rejected``: anything else, e.g. serial-number lines ``SN:...**GARANTIE 1AN** 0%``.

Spaced thousands are read whole: ``3 400,000 1 200,000 7 %`` is quantity 3, price
400.000, amount 1200.000; ``CLE USB 84 1 298,996 298,996 19%`` is quantity 1, not 84.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.functions.numbers import MONEY, total
from docmine.functions.text import strip
from docmine.operators.dumps import PAGE_KEY, distinct_pages, page_lines
from docmine.operators.invoice_lines import carried_fields
from docmine.operators.rules import ITEM_PATTERN, SUPPLIER_RULES

CANDIDATE = r"(\d+ ?%\s*\|?\s*$)|(^\s*\|[^|]*\|[^|]*\|\s*\d+\s*\|)"
# Digits of a printed amount; OCR sometimes reads a digit, the decimal comma or a
# thousands space as the letter O.
_D = r"[\dO]"
# An amount with optional spaced thousands (12,500 / 1 200,000), a plain one, or one
# whose separator became an O (5O854).
_SPACED = _D + r"{1,3}(?: " + _D + r"{3})*[.,]" + _D + r"+"
_PLAIN = _D + r"+[.,]" + _D + r"+"
_O_SEPARATOR = r"[\dO]*O[\dO]*(?:[.,][\dO]+)?"
_HEAD = r"^\s*([A-Z0-9][A-Z0-9-]*)\s+(.+?)\s+(\d+)\s+"
_RATE = r"\s*(\d+ ?%)\s*$"
_AMOUNT = "(" + _SPACED + "|" + _O_SEPARATOR + ")"
# Readings of a space-delimited row, tried together; the best-fitting one wins.
SPACE_READINGS = [
    _HEAD + "(" + _SPACED + "|" + _O_SEPARATOR + r")\s+" + _AMOUNT + _RATE,  # price may have thousands
    _HEAD + "(" + _PLAIN + "|" + _O_SEPARATOR + r")\s+" + _AMOUNT + _RATE,   # price has none
]
ONE_PRICE_ROW = _HEAD + "(" + _SPACED + ")" + _RATE
# What a letter O inside a number may stand for.
O_READINGS = [str(d) for d in range(10)] + [",", " "]
BAR_ROW = (r"^\s*\|\s*([^|]*?)\s*\|\s*([^|]*?)\s*\|\s*(\d+)\s*\|\s*([^|]*?)\s*\|[^|]*\|"
           r"\s*([^|]*?)\s*\|\s*(\d+ ?%)?\s*\|?\s*$")


def _money(c: Column) -> Column:
    return F.translate(F.regexp_replace(c, r"\s", ""), ",", ".").try_cast(MONEY)


def without_stray_marks(line: Column) -> Column:
    """Drop ``!`` and bars stuck to the end of a number (``14,066!``)."""
    return F.regexp_replace(line, r"(?<=[\dO])[!|]+(?=\s|$)", "")


def _digit_variants(text: Column) -> Column:
    """The text itself, or one reading per ``O_READINGS`` when it holds a letter O."""
    return F.when(text.contains("O"),
                  F.transform(F.array(*[F.lit(r) for r in O_READINGS]),
                              lambda r: F.regexp_replace(text, F.lit("O"), r)))\
        .otherwise(F.array(text))


ITEM_FIELDS = ["ref", "designation", "qte", "prix_unit", "montant", "tva"]


def _groups(line: Column, pattern: str, n: int) -> Column:
    """``struct<g1..gn>`` of the pattern's groups (stripped, empty as null), null on no match."""
    return F.when(line.rlike(pattern), F.struct(*[
        F.nullif(strip(F.regexp_extract(line, pattern, i)), F.lit("")).alias(f"g{i}")
        for i in range(1, n + 1)]))


def _fits(r: Column, qty: Column, rank: int) -> Column:
    """Every (price, amount) reading of one pattern's groups with its fit."""
    def per_price(p):
        def per_amount(a):
            return F.struct(F.abs(qty * _money(p) - _money(a)).alias("fit"), F.lit(rank).alias("rank"),
                            _money(p).alias("prix_unit"), _money(a).alias("montant"))
        return F.transform(_digit_variants(r["g5"]), per_amount)
    return F.flatten(F.transform(_digit_variants(r["g4"]), per_price))


def _best_space_reading(readings: list[str]) -> Column:
    """The space-row reading whose quantity x price is nearest its amount.

    Every reading and every reading of a letter O is a candidate; ties keep the earlier
    reading. ``readings`` name columns of extracted groups, computed once beforehand.
    """
    cands = []
    for rank, name in enumerate(readings):
        r = F.col(name)
        qty = r["g3"].try_cast("int")

        cands.append(F.when(r.isNotNull(), _fits(r, qty, rank)).otherwise(F.array()))
    return F.try_element_at(F.array_sort(F.filter(F.concat(*cands), lambda c: c["fit"].isNotNull())), F.lit(1))


def recover_candidates(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``status`` and the six item columns to each candidate row of ``df``.

    The work is staged: matches are extracted once into struct columns, the best-fitting
    reading is chosen from them, then one reading is kept per line.
    """
    base = df.columns
    raw = F.col(line)
    s1 = df.withColumn("_clean", without_stray_marks(raw))
    c = F.col("_clean")
    s2 = s1.select(*base,
                   _groups(raw, ITEM_PATTERN, 6).alias("_strict"),
                   _groups(raw, BAR_ROW, 6).alias("_bar"),
                   *[_groups(c, p, 6).alias(f"_space{i}") for i, p in enumerate(SPACE_READINGS)],
                   _groups(c, ONE_PRICE_ROW, 5).alias("_one"))
    readings = [f"_space{i}" for i in range(len(SPACE_READINGS))]
    s3 = s2.select(*base, "_strict", "_bar", "_one", *readings, _best_space_reading(readings).alias("_fit"))

    def item(g: Column, price: Column, amount: Column, tva: Column) -> Column:
        return F.struct(g["g1"].alias("ref"), g["g2"].alias("designation"),
                        g["g3"].try_cast("int").alias("qte"), price.alias("prix_unit"),
                        amount.alias("montant"), tva.alias("tva"))

    strict, bar, one, fit = F.col("_strict"), F.col("_bar"), F.col("_one"), F.col("_fit")
    # "... 35 2 5,174 7%" prints a quantity and an amount: the strict pattern takes the end of the
    # description for the quantity, and the quantity for a price without decimals
    product = strict["g3"].try_cast("decimal(18,3)") * strict["g4"].try_cast("decimal(18,3)")
    one_price = F.coalesce(strict["g4"].rlike(r"^\d+$") & (
        F.abs(product - F.translate(strict["g5"], ",", ".").try_cast(MONEY)) > 0.01), F.lit(False))
    chosen_space = F.coalesce(*[F.when(fit["rank"] == i, F.col(n)) for i, n in enumerate(readings)])
    s4 = s3.select(
        *base,
        F.when(strict.isNotNull() & ~one_price, item(strict, F.translate(strict["g4"], ",", ".").try_cast(MONEY),
                                        F.translate(strict["g5"], ",", ".").try_cast(MONEY), strict["g6"]))
         .alias("_strict_item"),
        F.when(one_price, F.struct(
            strict["g1"].alias("ref"), F.concat_ws(" ", strict["g2"], strict["g3"]).alias("designation"),
            strict["g4"].try_cast("int").alias("qte"), F.lit(None).cast(MONEY).alias("prix_unit"),
            F.translate(strict["g5"], ",", ".").try_cast(MONEY).alias("montant"), strict["g6"].alias("tva")))
         .alias("_short_item"),
        F.when(bar.isNotNull() & bar["g3"].rlike(r"^\d+$") & _money(bar["g5"]).isNotNull(),
               item(bar, _money(bar["g4"]), _money(bar["g5"]), bar["g6"])).alias("_bar_item"),
        F.when(fit.isNotNull(), item(chosen_space, fit["prix_unit"], fit["montant"], chosen_space["g6"])).alias("_space_item"),
        F.when(one.isNotNull() & _money(F.translate(one["g4"], "O", "0")).isNotNull(),
               item(one, F.lit(None).cast(MONEY), _money(F.translate(one["g4"], "O", "0")), one["g5"])).alias("_one_item"))
    s5 = s4.select(*base,
                   F.when(F.col("_strict_item").isNotNull(), F.lit("strict"))
                   .when(F.coalesce("_short_item", "_bar_item", "_space_item", "_one_item").isNotNull(), F.lit("recovered"))
                   .otherwise(F.lit("rejected")).alias("status"),
                   F.coalesce("_strict_item", "_short_item", "_bar_item", "_space_item", "_one_item").alias("_item"))
    return s5.select(*base, "status", *[F.col(f"_item.{f}").alias(f) for f in ITEM_FIELDS])


def recover_item_lines(dumps: DataFrame) -> DataFrame:
    """Every candidate item line of every page with its status, header fields and values."""
    return recover_page_lines(distinct_pages(dumps))


def recover_page_lines(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``recover_item_lines`` of pages that are already cut, with the columns ``carry`` of each page beside its lines."""
    lines = carried_fields(page_lines(F.col("body")), SUPPLIER_RULES)
    cands = F.filter(lines, lambda s: s["line"].rlike(CANDIDATE))
    rows = pages.select(*PAGE_KEY, *carry, F.explode(cands).alias("r"))
    out = rows.select(*PAGE_KEY, *carry, F.col("r.line_no").alias("line_no"), F.col("r.line").alias("line"),
                      *[F.col(f"r.{r.name}").alias(r.name) for r in SUPPLIER_RULES])
    rec = recover_candidates(out, "line")
    return rec.select(*PAGE_KEY, *carry, "line_no", "status", "line", *[r.name for r in SUPPLIER_RULES], *ITEM_FIELDS)


def spend_with_recovered(candidates: DataFrame) -> DataFrame:
    """Per supplier named on candidate item lines: the amount and count of strict lines,
    the amount once recovered lines are added, and how many candidates stayed rejected.

    ``candidates`` is the output of ``recover_item_lines``. The gap between ``montant``
    and ``strict_montant`` is the spend the strict item pattern alone would miss. One
    grouping by supplier, combined map-side, so a supplier holding most lines costs one
    partial row per task.
    """
    status = F.col("status")
    return (candidates.where(F.col("fournisseur").isNotNull())
            .groupBy("fournisseur")
            .agg(total(F.when(status == "strict", F.col("montant"))).alias("strict_montant"),
                 F.count_if(status == "strict").alias("strict_lines"),
                 total(F.when(status != "rejected", F.col("montant"))).alias("montant"),
                 F.count_if(status == "recovered").alias("recovered_lines"),
                 F.count_if(status == "rejected").alias("rejected_lines"))
            .orderBy(F.desc("montant"), F.asc("fournisseur")))
