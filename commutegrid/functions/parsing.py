"""Parsing raw text columns into numbers, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal number with optional sign, fraction and exponent: "3", "-1", "2.0", ".5", "1e1".
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal with a dot, no exponent: "2", "2.5", "-0.75".
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading and trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_count(col: Column) -> Column:
    """Read a head count written as text; anything that is not a whole number is NULL.

    ``' 3'`` -> 3, ``'2.0'`` -> 2, ``'1e1'`` -> 10, ``'-1'`` -> -1; NULL, empty,
    ``'NA'``, words and numbers with a non-zero fraction give NULL.  The regex
    gate keeps out forms that a bare cast would accept (``'Infinity'``, ``'1d'``).
    """
    text = strip_space(col)
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(DecimalType(38, 18)))
    general = F.when(value == F.floor(value), value.try_cast("bigint"))
    # Most counts are bare digits, which a cast to a number and back leaves as they are.
    # That takes a fraction of a pattern's time, and gives the same value as the general rule.
    plain = col.try_cast("bigint")
    return F.when(plain.cast("string") == col, plain).otherwise(general)


def parse_decimal(col: Column) -> Column:
    """Read a plain dot decimal (no exponent) as a double; other text gives NULL."""
    text = strip_space(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
