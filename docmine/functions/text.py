"""Text helpers shared by the extraction operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python-style strip: Unicode white space at both ends (Spark's trim removes spaces only).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space of any kind at both ends."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def capture(c, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``c``, the given group; null when there is no match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def flatten_newlines(c) -> Column:
    """Every newline becomes one space, so a text fits one CSV line."""
    return F.translate(_col(c), "\n", " ")


def collapse_spaces(c) -> Column:
    """Strip, then turn each inner run of white space into a single space."""
    return F.regexp_replace(strip(c), r"(?U)\s+", " ")
