"""Parse numbers and dates from raw strings. Malformed values become null instead of raising.

Spark's casts accept formats that are invalid in the sources (exponents, tabs, non-ASCII digits,
partial dates), so each value is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NPI_PATTERN = r"\A *+[0-9]{1,18} *\z"
_DATE_PATTERN = (
    r"\A *+(?!.*0000)(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *\z"
)


def is_npi(name: str) -> Column:
    """Return whether the value is a provider number (NPI): 1 to 18 ASCII digits after trimming."""
    return F.col(name).rlike(_NPI_PATTERN)


def parse_npi(name: str) -> Column:
    """Parse an NPI as a bigint so that leading zeros are ignored."""
    return F.when(is_npi(name), F.col(name).try_cast("bigint"))


def parse_amount(name: str) -> Column:
    """Parse a dollar amount such as ``$1,234.56``, rounding to cents (half away from zero)."""
    return _parse_decimal(name, ignored="$,")


def parse_count(name: str) -> Column:
    """Parse a count such as ``1,200`` or ``10.5``, rounding to two decimals, then to an integer."""
    return F.round(_parse_decimal(name, ignored=",")).try_cast("int")


def parse_date(name: str) -> Column:
    """Parse a valid date in ``M/D/YYYY`` or ``YYYY-MM-DD`` format, ignoring surrounding spaces."""
    year_first = F.regexp_replace(name, "([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return F.when(F.col(name).rlike(_DATE_PATTERN), year_first.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / micros_per_day).cast("int")
    )


def _parse_decimal(name: str, ignored: str) -> Column:
    """Parse an optionally signed decimal, stripping outer spaces and ``ignored`` characters."""
    matches_format = F.col(name).rlike(
        rf"\A[ {ignored}]*+[+-]?+[0-9.{ignored}]++[ {ignored}]*+\z"
    )
    cleaned = F.col(name)
    for character in ignored:
        cleaned = F.replace(cleaned, F.lit(character))
    return F.when(matches_format, cleaned.try_cast("decimal(12,2)"))
