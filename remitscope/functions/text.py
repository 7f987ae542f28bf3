"""Case-insensitive (via lowercasing), accent-sensitive text comparison. Only spaces are trimmed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return F.lower(F.trim(text))


def is_non_empty(name: str) -> Column:
    """Return whether a column is neither null nor ``''``. The result is never null."""
    text = F.col(name)
    return text.isNotNull() & (text != "")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def decode_windows_1252(name: str) -> Column:
    """Reinterpret an ISO-8859-1-decoded column as Windows-1252.

    Spark's readers don't support Windows-1252. The encodings differ only in bytes 0x80 to 0x9F.
    The five bytes that Windows-1252 leaves unassigned keep their byte value as the code point.
    """
    decoded_chars = {
        chr(byte): bytes([byte]).decode("cp1252", "ignore")
        for byte in range(0x80, 0xA0)
    }
    char_map = {
        control: decoded for control, decoded in decoded_chars.items() if decoded
    }
    translated = F.translate(name, "".join(char_map), "".join(char_map.values()))
    is_ascii = F.octet_length(name) == F.length(
        name
    )  # Fast path: much cheaper than translate.
    return F.when(is_ascii, F.col(name)).otherwise(translated)
