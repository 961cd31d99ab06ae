"""Invoice item lines and page summaries from OCR dumps.

Within a page, each line sees the header values matched at or above it (a header below
an item never reaches it), and values reset on every page. The carry is one ``aggregate``
pass over the page's lines, so every rule's pattern runs once per line, and it stays on
the row that holds the page: no window, no shuffle, and the same code runs in batch and
in Structured Streaming.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from docmine.functions.numbers import MONEY, decimal_comma
from docmine.functions.text import strip
from docmine.operators.dumps import PAGE_KEY, distinct_pages, dump_pages, page_lines
from docmine.operators.rules import (BELOW_PRODUCT, CLIENT_RULES, ITEM_PATTERN, SUMMARY_RULES, SUPPLIER_RULES,
                                     FieldRule)

ITEM_COLUMNS = ["ref", "designation", "qte", "prix_unit", "montant", "tva"]


def rule_match(line: Column, rule: FieldRule) -> Column:
    """The rule's value on one line, or null."""
    v = F.regexp_extract(line, rule.pattern, rule.group)
    if rule.strip:
        v = strip(v)
    v = F.nullif(v, F.lit(""))
    if rule.guard:
        v = F.when(line.contains(rule.guard), v)
    return v


def carried_fields(lines: Column, rules: list[FieldRule]) -> Column:
    """``array<struct<line_no, line, <rule fields>>>``: each line with the values it sees."""
    names = [r.name for r in rules]
    out_type = ArrayType(StructType(
        [StructField("line_no", IntegerType()), StructField("line", StringType())]
        + [StructField(n, StringType()) for n in names]))
    matched = F.transform(lines, lambda ln: F.struct(
        ln.alias("line"), *[rule_match(ln, r).alias(r.name) for r in rules]))
    zero = F.struct(F.lit(0).alias("n"),
                    *[F.lit(None).cast("string").alias(n) for n in names],
                    F.array().cast(out_type).alias("out"))

    def step(acc, x):
        cur = []
        for r in rules:
            if r.mode == "first":
                cur.append(F.coalesce(acc[r.name], x[r.name]).alias(r.name))
            else:
                cur.append(F.coalesce(x[r.name], acc[r.name]).alias(r.name))
        n = (acc["n"] + 1).alias("n")
        row = F.struct((acc["n"] + 1).alias("line_no"), x["line"].alias("line"), *cur)
        return F.struct(n, *cur, F.array_append(acc["out"], row.cast(out_type.elementType)).alias("out"))

    return F.aggregate(matched, zero, step, lambda acc: acc["out"])


def _item_columns(line: Column) -> list[Column]:
    def g(i):
        return F.regexp_extract(line, ITEM_PATTERN, i)

    return [
        strip(g(1)).alias("ref"),
        strip(g(2)).alias("designation"),
        g(3).try_cast("int").alias("qte"),
        decimal_comma(g(4), MONEY).alias("prix_unit"),
        decimal_comma(g(5), MONEY).alias("montant"),
        strip(g(6)).alias("tva"),
    ]


def page_item_lines(pages: DataFrame, keys: list[str], rules: list[FieldRule], keep_pages: bool = False) -> DataFrame:
    """Item lines of ``pages`` (``keys`` and ``body``), each page read on its own.

    With ``keep_pages``, a page without item lines has one row whose ``line_no`` is null.
    """
    lines = carried_fields(page_lines(F.col("body")), rules)
    items = F.filter(lines, lambda s: s["line"].rlike(ITEM_PATTERN))
    rows = pages.select(*keys, (F.explode_outer if keep_pages else F.explode)(items).alias("r"))
    return rows.select(*keys, F.col("r.line_no").alias("line_no"),
                       *[F.col(f"r.{r.name}").alias(r.name) for r in rules],
                       *_item_columns(F.col("r.line")))


def item_lines(dumps: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Item lines with the header fields of ``rules``, one per item line of every row.

    A stream is row-local (no state) and expects each file once; a batch drops copies of files.
    """
    pages = dump_pages(dumps) if dumps.isStreaming else distinct_pages(dumps)
    return page_item_lines(pages, PAGE_KEY, rules)


def extract_item_lines(dumps: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """``item_lines`` keyed by file, page and line, each distinct file read once."""
    return item_lines(dumps, rules)


def extract_invoice_lines(dumps: DataFrame) -> DataFrame:
    """Supplier layout: item lines with invoice number, supplier, date, client code and contacts."""
    return extract_item_lines(dumps, SUPPLIER_RULES)


def extract_invoice_lines_client(dumps: DataFrame) -> DataFrame:
    """Client layout: item lines with invoice number, date, client code, name, address, tax id."""
    return extract_item_lines(dumps, CLIENT_RULES)


def first_match_fields(lines: Column, rules: list[FieldRule]) -> Column:
    """A struct with each rule's first non-null value on the page."""
    def matcher(rule):
        return lambda ln: rule_match(ln, rule)

    return F.struct(*[
        F.try_element_at(F.filter(F.transform(lines, matcher(r)), lambda v: v.isNotNull()),
                         F.lit(1)).alias(r.name)
        for r in rules])


def service_line(lines: Column) -> Column:
    """What a service invoice bills: the line above the amount before tax, unless it holds another field."""
    printed = F.filter(lines, lambda line: strip(line) != "")
    below = F.transform(printed, lambda line: line.rlike(BELOW_PRODUCT))
    above = F.get(printed, F.array_position(below, F.lit(True)) - 2)
    labelled = reduce(or_, [rule_match(above, rule).isNotNull() for rule in SUMMARY_RULES])
    return F.when(~labelled, strip(above))


def _money(c: Column) -> Column:
    return decimal_comma(F.regexp_replace(c, " ", ""), MONEY)


def extract_invoice_summaries(dumps: DataFrame) -> DataFrame:
    """One row per page: identity, contacts, product line, amount, VAT and amount due.

    Every field needs its label (matched in any case) and keeps its first match on the
    page; amounts are read whole, spaced thousands included (``2 030,000`` is 2030.000).
    """
    return page_summaries(distinct_pages(dumps))


def page_summaries(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``extract_invoice_summaries`` of pages that are already cut, with the columns ``carry`` of each page."""
    found = pages.select(*PAGE_KEY, *carry, page_lines(F.col("body")).alias("lines")).select(
        *PAGE_KEY, *carry, first_match_fields(F.col("lines"), SUMMARY_RULES).alias("s"), service_line(F.col("lines")).alias("produit"))
    names = [rule.name for rule in SUMMARY_RULES]
    place = names.index("montant")
    out = found.select(*PAGE_KEY, *carry, *[f"s.{c}" for c in names[:place]], "produit", *[f"s.{c}" for c in names[place:]])
    for c in ("montant", "tva", "net_a_payer"):
        out = out.withColumn(c, _money(F.col(c)))
    return out
