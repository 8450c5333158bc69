"""Euro price text to numbers, as native Column expressions.

Rules: remove every ``€``, keep what precedes the first ``/``, strip white
space (Unicode white space, no-break space included); when a comma remains,
delete every ``.`` and turn ``,`` into ``.``; the rest must be a plain decimal
or exponent number, otherwise the price is null.  So ``0,95€ / UN`` is 0.95,
``€1.234,56/kg`` is 1234.56, ``1.234`` is 1.234 and ``1,234.56`` is 1.23456,
while ``nan``, ``inf``, ``1d`` and ``indisponível`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode White_Space plus the four
# information-separator controls.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_text(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def parse_number(text: Column) -> Column:
    """A plain decimal or exponent number as double; anything else is null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def clean_price(col: Column) -> Column:
    """Price text (or a number) to a double, null when it does not parse."""
    text = F.replace(col.cast("string"), F.lit("€"), F.lit(""))
    text = strip_text(F.substring_index(text, "/", 1))
    text = F.when(
        text.contains(","),
        F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")),
    ).otherwise(text)
    return parse_number(text)


def finite(col: Column) -> Column:
    """The value when it is a finite number, else null."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
