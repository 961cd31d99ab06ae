"""Give text records declared types: repair values in another notation, and tell which records still don't fit.

What a column accepts is a rule kept as data: a test, the repaired text of a value that fails it (if there is one),
and the type. Outer white space never matters, and missing values always fit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.functions.dates import any_date, iso_date
from docmine.functions.numbers import AMOUNT_PATTERN, parse_int
from docmine.functions.text import strip


@dataclass(frozen=True)
class ColumnRule:
    type: str
    fits: Callable[[Column], Column]
    repair: Callable[[Column], Column] = lambda value: F.lit(None).cast("string")


def _amount_fits(value: Column) -> Column:
    return value.rlike(AMOUNT_PATTERN)


def _with_point(value: Column) -> Column:
    """An amount whose only comma is its decimal sign."""
    repaired = F.translate(value, ",", ".")
    return F.when((F.length(value) - F.length(F.translate(value, ",", "")) == 1) & _amount_fits(repaired), repaired)


QUANTITY = ColumnRule("int", lambda value: parse_int(value).isNotNull())
AMOUNT = ColumnRule("decimal(38,6)", _amount_fits, _with_point)
DATE = ColumnRule("date", lambda value: iso_date(value).isNotNull(),
                  lambda value: F.date_format(any_date(value), "yyyy-MM-dd"))
LEVEL = ColumnRule("string", lambda value: F.lower(value).isin("weak", "average", "strong"))


def check_records(records: DataFrame, rules: dict[str, ColumnRule]) -> DataFrame:
    """``records`` with ``misfits``: ``column_name, value, repaired`` of every value that does not fit its column."""
    def misfit(name: str, rule: ColumnRule) -> Column:
        value = strip(name)
        bad = F.coalesce(value, F.lit("")) != ""
        return F.when(bad & ~F.coalesce(rule.fits(value), F.lit(False)),
                      F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), rule.repair(value).alias("repaired")))

    return records.withColumn("misfits", F.array_compact(F.array(*[misfit(*rule) for rule in rules.items()])))


def _repaired_everywhere() -> Column:
    return F.forall("misfits", lambda m: m["repaired"].isNotNull())


def typed_records(checked: DataFrame, rules: dict[str, ColumnRule]) -> DataFrame:
    """The records whose values all fit or were repaired, with their declared types. Missing values are null."""
    def typed(name: str) -> Column:
        if name not in rules:
            return F.col(name)
        repaired = F.try_element_at(F.filter("misfits", lambda m: m["column_name"] == name), F.lit(1))["repaired"]
        return F.nullif(F.coalesce(repaired, strip(name)), F.lit("")).try_cast(rules[name].type).alias(name)

    return checked.where(_repaired_everywhere()).select(*[typed(c) for c in checked.columns if c != "misfits"])


def quarantined_records(checked: DataFrame) -> DataFrame:
    """The other records, whole and as stored, with their misfits."""
    return checked.where(~_repaired_everywhere())
