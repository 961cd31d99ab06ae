"""Number parsing for curated tables and OCR text.

Curated CSV columns arrive as text. A value counts as a number only when its
space-trimmed text is an optional minus, digits, and optionally a dot and digits;
anything else (decimal comma, a letter O for a zero, ``x3``, ``un``, empty) is
null, never an error. OCR prices use a decimal comma instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"
TOTAL = "decimal(38,3)"

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, type_: str = MONEY) -> Column:
    """Dot-decimal text -> DECIMAL, null when the trimmed text is not a plain number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(type_))


def parse_int(c) -> Column:
    """Integer text -> INT, null when not digits with an optional minus or out of range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def decimal_comma(c, type_: str = MONEY) -> Column:
    """OCR price text (``1 200,000`` style without the spaces) -> DECIMAL.

    Commas become dots, then the text is cast; ``1.234,5`` has two dots and is null.
    """
    return F.translate(_col(c), ",", ".").try_cast(type_)


def total(c) -> Column:
    """Sum of an amount as DECIMAL(38,3), 0 when every value is null or there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
