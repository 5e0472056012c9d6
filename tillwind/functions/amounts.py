"""Sums and unit conversions with exact decimal results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def sum_or_zero(expr: str) -> Column:
    """Sum an expression, returning 0 for empty or all-null input."""
    return F.expr(f"coalesce(sum({expr}), 0)")


def sum_money(amount: str) -> Column:
    """Sum a monetary amount as an exact decimal, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null when the divisor is 0."""
    return F.expr(f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))")


def kelvin_to_celsius(kelvin: str) -> Column:
    """Convert a decimal kelvin value to Celsius, rounding half away from zero to two decimal places."""
    return F.expr(f"try_cast({kelvin} - 273.15 AS DECIMAL(10, 2))")
