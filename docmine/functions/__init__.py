"""Column helpers: number, date and text parsing built from Spark SQL functions."""

from docmine.functions.numbers import decimal_comma, parse_amount, parse_int
from docmine.functions.text import capture, flatten_newlines, strip

__all__ = [
    "capture",
    "decimal_comma",
    "flatten_newlines",
    "parse_amount",
    "parse_int",
    "strip",
]
