"""Row-level cleaning transformations. All use built-in expressions and require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitscope.functions.parsing import parse_amount, parse_count
from remitscope.functions.text import any_of, is_non_empty


class TextRule(NamedTuple):
    """A rule that assigns ``label`` to text that contains or equals one of the terms."""

    label: str
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()


def drop_blank_lines(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null or empty. Whitespace-only lines are kept."""
    return df.filter(is_non_empty(column))


def split_fixed_width(
    df: DataFrame, column: str, layout: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Add one trimmed column per field in ``layout``, which maps name to (start, length or None)."""
    return df.withColumns(
        {
            name: F.trim(
                F.substring(
                    column, start, F.length(column) if length is None else length
                )
            )
            for name, (start, length) in layout.items()
        }
    )


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces."""
    return df.withColumns({name: F.trim(name) for name in columns})


def lower_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase string columns for case-insensitive grouping and joins."""
    return df.withColumns({name: F.lower(name) for name in columns})


def clean_currency(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse currency strings as decimals with cent precision; invalid values become null."""
    return df.withColumns({name: parse_amount(name) for name in columns})


def clean_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse count strings as integers; invalid values become null."""
    return df.withColumns({name: parse_count(name) for name in columns})


def decode_codes(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str, into: str
) -> DataFrame:
    """Add each code's label, matched case-insensitively without trimming. Null gets the default."""
    return df.withColumn(into, _look_up_label(F.col(column), labels, default))


def classify_by_prefix(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str, into: str
) -> DataFrame:
    """Add a label based on the first character of ``column``, ignoring case."""
    return df.withColumn(
        into, _look_up_label(F.substring(column, 1, 1), labels, default)
    )


def classify_by_rules(
    df: DataFrame, column: str, rules: Sequence[TextRule], default: str, into: str
) -> DataFrame:
    """Add the label of the first rule that matches ``column``, ignoring case."""
    text = F.lower(column)
    labels = []
    for rule in rules:
        conditions = [text.contains(term.lower()) for term in rule.contains]
        conditions += [text == term.lower() for term in rule.equals]
        labels.append(F.when(any_of(conditions), rule.label))
    return df.withColumn(into, F.coalesce(*labels, F.lit(default)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def _look_up_label(code: Column, labels: Mapping[str, str], default: str) -> Column:
    entries = [
        F.lit(text) for key, label in labels.items() for text in (key.lower(), label)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), F.lower(code)), F.lit(default)
    )
