"""Numeric validity checks and the decimal-number text pattern."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; never null."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))  # NaN is greater than any other number


def all_of(conditions) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_finite(cols) -> Column:
    return all_of(is_finite(c) for c in cols)


def decimal_text_to_double(text: Column) -> Column:
    """The double a decimal-number text denotes, null when the text is not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
