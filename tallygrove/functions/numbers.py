"""Numeric column expressions that return null instead of raising on missing or malformed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    expr,
    format_number,
    lit,
    log10,
    replace,
    rint,
    when,
)

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for infinities and NaN (which Spark sorts highest), null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Stricter than a cast, which also accepts ``NaN`` and ``12d``."""
    return when(
        text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column) -> Column:
    """Parse decimal digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(r"\A[+-]?+[0-9]++\z"), text.try_cast("bigint"))


def log10_positive(value: Column) -> Column:
    """Return the base-10 logarithm of a finite, positive value, or null otherwise."""
    return log10(finite_or_null(value))


def round_even(value: Column, digits: int) -> Column:
    """Round half to even, after removing floating-point noise beyond the ninth decimal place."""
    return bround(bround(value, max(digits, 9)), digits)


def dollar_label(amount: Column) -> Column:
    """Format an amount as whole dollars, like ``$2,670``, rounding half to even."""
    return concat(lit("$"), _format_thousands(amount))


def money_label(amount: Column) -> Column:
    """Format an amount as whole dollars, like ``$ 2670``, rounding half to even."""
    return concat(lit("$ "), replace(_format_thousands(amount), lit(",")))


def _format_thousands(amount: Column) -> Column:
    # Small negative amounts round to -0.0; adding zero normalizes that to 0.0.
    return format_number(rint(finite_or_null(amount)) + 0.0, 0)


def evaluate_polynomial(x: str, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at the SQL expression ``x``, with coefficients ordered constant term first.

    The expression is built as a SQL string because each ``Column`` operator costs a dozen JVM calls.
    """
    horner_sql = f" + ({x}) * (".join(
        f"{coefficient!r}D" for coefficient in coefficients
    )
    return expr(horner_sql + ")" * (len(coefficients) - 1))
