"""Cleaning of the student skills sheet: tidy names, encode levels, de-duplicate, drop gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.functions.text import strip

# Ordinal skill levels, lowest first: weak -> 1, average -> 2, strong -> 3.
LEVELS = ["weak", "average", "strong"]
SKILL_COLUMNS = ["python", "sql", "java"]
# Display names of the skill columns, as reported in level counts.
SKILL_NAMES = {"python": "Python", "sql": "SQL", "java": "Java"}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip column names and turn each space into ``_`` (case kept); collisions are an error."""
    names = [c.strip().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def encode_ordinal(c, levels: list[str] = LEVELS) -> Column:
    """Level stripped of white space (spaces, tabs ...) and lower-cased -> its 1-based rank
    in ``levels``; anything else is null."""
    v = F.lower(strip(F.col(c) if isinstance(c, str) else c))
    out = F.lit(None).cast("int")
    for i, level in reversed(list(enumerate(levels, start=1))):
        out = F.when(v == level, F.lit(i)).otherwise(out)
    return out


def clean_table(df: DataFrame, level_columns: list[str] = SKILL_COLUMNS,
                suffix: str = "_level") -> DataFrame:
    """Normalise names, replace each level column by its encoded ``<name><suffix>`` column
    (placed last), keep identical rows once and drop rows with any null or NaN.

    So ``Weak`` and `` weak `` collapse, and an unknown level removes its row.
    """
    t = normalize_columns(df)
    others = [c for c in t.columns if c not in level_columns]
    encoded = t.select(*others, *[encode_ordinal(c).alias(f"{c}{suffix}") for c in level_columns])
    return encoded.dropDuplicates().na.drop(how="any")


def level_distribution(clean: DataFrame, level_columns: list[str] = SKILL_COLUMNS,
                       suffix: str = "_level") -> DataFrame:
    """``(skill, level, n)``: cleaned rows per level of each skill (one pass, stacked)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(SKILL_NAMES.get(c, c)).alias("skill"),
                                         F.col(f"{c}{suffix}").alias("level"))
                                for c in level_columns]))
    return (clean.select(pairs.alias("p")).select("p.skill", "p.level")
            .groupBy("skill", "level").agg(F.count(F.lit(1)).alias("n")))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``, ties broken by every other column (nulls first)."""
    others = [c for c in df.columns if c != key]
    return df.orderBy(F.asc_nulls_first(key), *[F.asc_nulls_first(c) for c in others]).limit(n)
