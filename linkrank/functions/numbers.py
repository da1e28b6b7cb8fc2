"""Doubles as text: the Java form used by saved states and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, as written by Java or by hand.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def java_double(c: Column | str) -> Column:
    """Format a double the way Java prints it.

    Shortest digits that read back to the same value; plain decimal with at
    least one fractional digit from 0.001 up to 10^7, otherwise ``d.dddE-n``
    (``2.5E-4``). Spark's string cast produces exactly this form.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double").cast("string")


def parse_decimal(c: Column | str) -> Column:
    """Read a decimal or exponent number; null when missing or unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))
