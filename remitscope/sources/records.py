"""Detect CSV record boundaries in files that are read in parallel.

Spark cannot split a CSV file whose quoted fields may contain line breaks, since a task cannot tell
whether its split starts inside quotes. The file is instead read as plain lines, and regexes find
the few lines that could open or close a multiline field. Quotes are first paired within each
split. The remaining lines, about two per split, are then paired per file. Only the lines of the
resulting multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from enum import IntFlag

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.session import add_package_to_worker_path
from remitscope.sources.scratch import materialize

_QUOTED_TEXT = '(?:[^"]++|"")*+'
QUOTED_FIELD = f'"{_QUOTED_TEXT}"'
_FIELD = f'(?:{QUOTED_FIELD}|(?!")[^,]*+)'
# Every quoted field is closed, and line feeds occur only inside quoted fields.
_VALID_RECORD = rf'\A(?:[^"\n]++|(?<![^,]){QUOTED_FIELD}(?![^,])|(?<=[^,])")*+\z'
# Spark's CSV reader fails beyond 20,480 fields, even if the extra fields would be dropped.
_MAX_FIELDS = 20_000


class _LineRole(IntFlag):
    """Possible roles of a line. OPENS assumes it starts outside quotes; CLOSES/CONTINUES inside."""

    OPENS = 1
    CLOSES = 2
    CONTINUES = 4
    STARTS_SPLIT = 8
    ENDS_SPLIT = 16


_ROLE_PATTERNS = {
    _LineRole.OPENS: rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z',
    _LineRole.CLOSES: rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z',
    _LineRole.CONTINUES: rf'\A{_QUOTED_TEXT}",(?:{_FIELD},)*+"{_QUOTED_TEXT}\z',
}
# A marker is either an unpaired line with its ``role``, or a span of lines ``first`` to ``last``
# within a split, which belong to the record that starts at line number ``record``.
_MARKER_COLUMNS = ("file_id", "split", "first", "last", "record", "role")
_MARKER_SCHEMA = ", ".join(f"{name} bigint" for name in _MARKER_COLUMNS)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a record starting on this line leaves a quoted field open."""
    return line.contains('"') & line.rlike(_ROLE_PATTERNS[_LineRole.OPENS])


def sanitize_record(record: Column) -> Column:
    """Rewrite a CSV record so it cannot fail the reader or consume subsequent records.

    Nearly all records are unchanged. In the rest, stray quotes are escaped as part of the value.
    """

    def quote_field(field: Column) -> Column:
        quote = F.lit('"')
        quoted = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
        return F.when(field.rlike(rf"\A{QUOTED_FIELD}\z"), field).otherwise(quoted)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*+),")
    )
    rewritten = F.array_join(
        F.transform(F.slice(fields, 1, _MAX_FIELDS), quote_field), ","
    )
    is_safe = (F.octet_length(record) < _MAX_FIELDS) & record.rlike(_VALID_RECORD)
    return F.when(is_safe, record).otherwise(rewritten)


def assemble_records(lines: DataFrame, line_ending: str) -> DataFrame:
    """Assemble lines into ``file_id, text`` records, skipping headers and empty records.

    ``lines`` is a scan of ``file_id, split, text``, where ``split`` is the starting byte offset of
    the line's split. An opening quote that is never closed does not merge any lines.
    """
    # Materialize the numbered lines because Spark may partition a second scan differently.
    lines = materialize(lines.withColumn("number", F.monotonically_increasing_id()))
    line_to_record = _find_record_spans(lines).select(
        F.explode(F.sequence("first", "last")).alias("number"), "record"
    )
    line_to_record = materialize(line_to_record)

    ordered_lines = F.sort_array(F.collect_list(F.struct("split", "number", "text")))[
        "text"
    ]
    multiline_records = (
        lines.join(line_to_record.dropna(), "number")
        .groupBy("file_id", "record")
        .agg(F.array_join(ordered_lines, line_ending).alias("text"))
    )
    single_line_records = lines.join(line_to_record, "number", "left_anti").filter(
        "text != ''"
    )
    return single_line_records.select("file_id", "text").union(
        multiline_records.drop("record")
    )


def _find_record_spans(lines: DataFrame) -> DataFrame:
    """Return span markers for multiline records and headers. Headers have a null ``record``."""
    add_package_to_worker_path(lines.sparkSession)
    splits = lines.groupBy("file_id", "split").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    splits, text = materialize(splits), F.col("text")
    headers = splits.filter("split = 0").withColumn("last", F.col("first"))
    role = sum(
        text.rlike(regex).cast("bigint") * int(flag)
        for flag, regex in _ROLE_PATTERNS.items()
    )
    candidates = (
        lines.filter(text.contains('"'))
        .select("file_id", "split", F.col("number").alias("first"), role.alias("role"))
        .filter("role > 0")
        .join(headers, "first", "left_anti")
    )
    by_split = candidates.groupBy("file_id", "split")
    markers = materialize(by_split.applyInArrow(_pair_quotes_in_split, _MARKER_SCHEMA))
    bounds_expr = f"stack(2, first, {_LineRole.STARTS_SPLIT}, last, {_LineRole.ENDS_SPLIT}) AS (first, role)"
    unpaired = markers.filter("role IS NOT NULL").select(
        "file_id", "split", "first", "role"
    )
    unpaired = unpaired.union(splits.selectExpr("file_id", "split", bounds_expr))
    file_spans = unpaired.groupBy("file_id").applyInArrow(
        _pair_quotes_in_file, _MARKER_SCHEMA
    )
    return (
        markers.filter("role IS NULL")
        .union(file_spans)
        .unionByName(headers, allowMissingColumns=True)
    )


def _pair_quotes_in_split(lines: pa.Table) -> pa.Table:
    """Pair quotes within a split once the quote state no longer depends on earlier splits."""
    file_id = lines["file_id"][0].as_py()
    split = lines["split"][0].as_py()

    def generate_markers() -> Iterator[tuple]:
        candidates = _rows(lines.sort_by("first"), "first", "role")
        for number, role in candidates:
            yield split, number, None, None, role
            if (
                role == _LineRole.CLOSES
            ):  # Inside quotes or not, the next line starts a record.
                break
        start_line = None
        for number, role in candidates:
            if start_line is not None and role & _LineRole.CLOSES:
                yield split, start_line, number, start_line, None
                start_line = None
            elif start_line is None or not role & _LineRole.CONTINUES:
                start_line = number if role & _LineRole.OPENS else None
        if start_line is not None:
            yield split, start_line, None, None, _LineRole.OPENS

    return _build_marker_table(file_id, generate_markers())


def _pair_quotes_in_file(lines: pa.Table) -> pa.Table:
    def sort_key(line: tuple[int, int, int]) -> tuple[int, int, int]:
        return *line[:2], {_LineRole.STARTS_SPLIT: 0, _LineRole.ENDS_SPLIT: 2}.get(
            line[2], 1
        )

    def generate_markers() -> Iterator[tuple]:
        spans: list[list[int]] = (
            []
        )  # [split, first, last] for each split of the open record.
        for split, number, role in sorted(
            _rows(lines, "split", "first", "role"), key=sort_key
        ):
            if spans and role == _LineRole.STARTS_SPLIT:
                spans.append([split, number, number])
            elif spans and role & (
                _LineRole.CLOSES | _LineRole.CONTINUES | _LineRole.ENDS_SPLIT
            ):
                spans[-1][2] = number
                if role & _LineRole.CLOSES:
                    yield from ((*span, spans[0][1], None) for span in spans)
                    spans = []
            elif role & _LineRole.OPENS:
                spans = [[split, number, number]]

    return _build_marker_table(lines["file_id"][0].as_py(), generate_markers())


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*[table[name].to_pylist() for name in columns])


def _build_marker_table(file_id: int, markers: Iterable[tuple]) -> pa.Table:
    rows = [dict(zip(_MARKER_COLUMNS, (file_id, *marker))) for marker in markers]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_MARKER_COLUMNS, pa.int64()))
    )
