"""Safe arithmetic that returns null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning null if there are none."""
    return F.sum(finite_or_null(value))


def sum_columns(*cols: Column | str) -> Column:
    """Sum columns row-wise, returning null if any input is null."""
    return reduce(operator.add, map(column, cols))


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return the floating-point quotient, or null if the denominator is zero.

    With ``digits``, the result is rounded using decimal arithmetic so that exact ties round away from zero.
    """
    if digits is None:
        return F.try_divide(numerator, denominator)
    quotient = F.try_divide(
        column(numerator).try_cast("decimal(23,4)"),
        column(denominator).try_cast("decimal(23,4)"),
    )
    return F.round(quotient, digits).cast("double")


def log_transform(value: Column | str) -> Column:
    """Return the natural logarithm, or null unless the value is positive and finite."""
    return F.ln(finite_or_null(value))
