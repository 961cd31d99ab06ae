"""Approximate aggregates for large purchase tables: quantiles, distinct counts, heavy hitters.

- Quantiles use Spark's ``percentile_approx``: its answer is a value of the data whose
  rank is within ``n / accuracy`` of the requested rank.
- Distinct counts use theta sketches (``theta_sketch_agg``): partial sketches merge
  map-side, the count is exact while a group holds fewer distinct values than the
  sketch's nominal entries (2^lg_entries) and within about 1/sqrt(2^lg_entries) relative
  error beyond.
- Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at most ``k``
  counters, summaries add up, and every estimate undercounts by at most n / (k + 1). The
  shuffle therefore carries at most ``k`` rows per partition, however many distinct
  values there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def approx_quantiles(values: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles of ``values`` (rank error at most n / accuracy)."""
    return F.percentile_approx(values, probabilities, accuracy)


def approx_distinct_count(values: Column, lg_entries: int = 12) -> Column:
    """Theta-sketch distinct count: exact below 2^lg_entries distinct values."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(values, lg_entries))


_SUMMARY = StructType([StructField("value", StringType()), StructField("count", LongType()),
                       StructField("rows", LongType())])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            v = b[column].dropna()
            rows += len(v)
            summary = summary.add(v.value_counts(), fill_value=0).astype("int64")
            if len(summary) > 8 * k:
                summary = _reduce(summary, k)
        summary = _reduce(summary, k)
        out = pd.DataFrame({"value": summary.index.astype(str), "count": summary.values.astype("int64"),
                            "rows": 0})
        total = pd.DataFrame({"value": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values on at least ``support`` of the non-null rows of ``column``.

    With k + 1 = ceil(4 / support) counters per partition every estimate is at most
    support/4 of n below the true count. Reporting estimates of at least 3/4 of the
    support therefore returns every value at or above the support and none below half of
    it. ``count_approx`` is the estimate.
    """
    k = math.ceil(4 / support) - 1
    parts = df.select(column).mapInPandas(_summaries(column, k), _SUMMARY)
    merged = (parts.groupBy("value")
              .agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")))
    n = F.sum("rows").over(Window.partitionBy())
    return (merged.withColumn("n", n)
            .where(F.col("value").isNotNull() & (F.col("count") >= F.col("n") * (0.75 * support)))
            .select(F.col("value").alias(column), F.col("count").alias("count_approx")))
