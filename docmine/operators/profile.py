"""Profile tables of text columns: the type that fits each column, missing and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.functions.dates import ISO_DATE_PATTERN

# A leading zero before another digit marks an identifier, not a number.
INTEGER_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL_PATTERN = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)\z"


def profile_columns(table: DataFrame) -> DataFrame:
    """``column_name, type, n_rows, n_missing, n_distinct``: one row per column of ``table``.

    Null and empty values are missing. ``type`` is the first of integer, decimal, date and text that
    fits all others. Equal values are counted before they are judged, so frequent ones cost one row per task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias("value"))
                      for c in table.columns])
    values = table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    date = value.rlike(ISO_DATE_PATTERN) & (F.length(value) == 10) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    all_fit = lambda fits: F.coalesce(F.bool_and(F.when(value.isNotNull(), fits)), F.lit(False))
    found = values.groupBy("column_name").agg(
        F.when(all_fit(value.rlike(INTEGER_PATTERN)), "integer").when(all_fit(value.rlike(DECIMAL_PATTERN)), "decimal")
        .when(all_fit(date), "date").otherwise("text").alias("type"),
        F.sum("n").alias("n_rows"), F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"))
    names = table.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in table.columns])).alias("column_name"))
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("type", F.lit("text")).alias("type"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_missing", "n_distinct")])
