"""Match product names that recognition damaged to the products already bought, by edit distance.

Known texts are cut into one segment more than the distance allows. At least one segment then stands unchanged in any
text within that distance, shifted by no more than the edits before it, so equal segments find all candidates with an ordinary
join. Texts that are known as they are never enter it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DISTANCE = 3


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Letters and digits only, in lower case and without accents."""
    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text).lower() if unicodedata.category(c)[0] == "L" or c.isdecimal())
    return texts.map(plain, na_action="ignore")


def _segment(text: Column, size: Column, k: Column, parts: int, shift: Column | None = None) -> tuple[Column, Column, Column]:
    """Start, length and text of segment ``k`` of a text of ``size`` letters, read from ``text`` at a shift."""
    start = F.floor(k * size / parts).cast("int")
    length = F.floor((k + 1) * size / parts).cast("int") - start
    return start, length, F.substring(text, start + 1 + (F.lit(0) if shift is None else shift), length)


def known_segments(text: Column, distance: int) -> Column:
    """The segments of a known text, each with the text's length and its own number."""
    size = F.length(text)
    return F.transform(F.sequence(F.lit(0), F.lit(distance)), lambda k: F.struct(
        size.alias("size"), k.alias("k"), _segment(text, size, k, distance + 1)[2].alias("segment")))


def possible_segments(text: Column, distance: int) -> Column:
    """All segments through which a known text within ``distance`` can meet ``text``.

    ``k`` edits at most lie before segment ``k`` of the first match, and ``distance - k`` behind it, which bounds its shift on both sides.
    """
    size = F.length(text)
    around = F.sequence(F.lit(-distance), F.lit(distance))

    def of_size(longer: Column) -> Column:
        other = size + longer

        def of_segment(k: Column) -> Column:
            start, length, _ = _segment(text, other, k, distance + 1)
            near = F.filter(around, lambda d: (F.abs(d) <= k) & (F.abs(d + longer) <= distance - k)
                            & (start + d >= 0) & (start + d + length <= size))
            return F.transform(near, lambda d: F.struct(
                other.alias("size"), k.alias("k"), _segment(text, other, k, distance + 1, d)[2].alias("segment")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(distance)), of_segment))

    return F.array_distinct(F.flatten(F.transform(F.filter(around, lambda longer: size + longer >= 0), of_size)))


def match_products(scanned: DataFrame, known: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``ref, designation, n_lines, product_ref, distance``: the nearest known product of each scanned one.

    Both tables have ``ref`` and ``designation``. Case, accents, spacing and punctuation don't matter; equally near products go by the smallest
    reference. Without a product within ``distance``, the last two columns are null.
    """
    text = plain_text(F.concat_ws(" ", "ref", "designation"))
    names = scanned.groupBy("ref", "designation").agg(F.count(F.lit(1)).alias("n_lines")).withColumn("text", text)
    products = (known.where("ref IS NOT NULL AND designation IS NOT NULL").select("ref", "designation").distinct()
                .select("ref", text.alias("found")).groupBy("found").agg(F.min("ref").alias("product_ref")))
    exact = names.join(products.withColumnRenamed("found", "text"), "text", "left").withColumn(
        "distance", F.when(F.col("product_ref").isNotNull(), 0))
    damaged = exact.where("product_ref IS NULL").select("text").distinct()
    segments = products.select("found", "product_ref", F.explode(known_segments(F.col("found"), distance)).alias("segment"))
    met = (damaged.select("text", F.explode(possible_segments(F.col("text"), distance)).alias("segment")).join(segments, "segment")
           .select("text", "found", "product_ref").distinct())
    apart = F.levenshtein("text", "found", distance)
    nearest = (met.withColumn("apart", apart).where("apart >= 0").groupBy("text")
               .agg(F.min(F.struct("apart", "product_ref")).alias("best")))
    return exact.join(nearest, "text", "left").select(
        "ref", "designation", "n_lines", F.coalesce("product_ref", "best.product_ref").alias("product_ref"),
        F.coalesce("distance", "best.apart").cast("int").alias("distance"))
