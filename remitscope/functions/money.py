"""Exact arithmetic and report formatting for dollar totals. Rounds half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def dollar_sum(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def dollar_sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two dollar amounts as doubles; null if either is null or the denominator is zero.

    Whole cents convert to doubles exactly, so mathematically equal ratios compare as ties.
    """
    cents = [
        (_to_column(amount) * 100).cast("double") for amount in (numerator, denominator)
    ]
    return F.try_divide(*cents)


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals, rounding once to ``scale`` places (at most five); null on division by zero.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding would turn
    23.4499996 into 23.5. Subtracting the remainder first makes the division exact.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = numerator * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return (truncated / scale_factor).cast(f"decimal(38,{scale})")


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_quotient(_to_column(part) * 100, _to_column(total), 1)


def format_dollars(total: Column | str) -> Column:
    """Format an amount as whole dollars, e.g. ``$1,235`` or ``$-40``."""
    # Round first because format_number uses half-even rounding.
    return F.concat(F.lit("$"), F.format_number(F.round(total), 0))


def format_percentage(part: Column | str, total: Column | str) -> Column:
    """Format ``part`` as a percentage of ``total``, e.g. ``7.9%``."""
    return F.concat(percentage(part, total).cast("string"), F.lit("%"))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
