"""Readers for the three source file formats, with all staging columns read as strings.

No validation or cleaning is applied. Every row includes the ``file_id`` of its source file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from remitscope import schemas
from remitscope.functions.text import decode_windows_1252
from remitscope.operators.grouping import union_all
from remitscope.sources.filesystem import SharedPath
from remitscope.sources.records import (
    assemble_records,
    has_unclosed_quote,
    sanitize_record,
)

LF = "\n"
CRLF = "\r\n"
UTF_8 = "UTF-8"
WINDOWS_1252 = "Windows-1252"
# Maps each byte to the code point of the same value, so arbitrary bytes round-trip as strings.
LATIN_1 = "ISO-8859-1"

_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default would drop NUL characters.
    "mode": "PERMISSIVE",
}


class Layout(NamedTuple):
    """The file format of a source: CSV with one header line, or plain text lines."""

    encoding: str
    line_ending: str
    is_csv: bool


LAYOUTS = {
    "medicare": Layout(UTF_8, LF, is_csv=True),
    "hospitals": Layout(WINDOWS_1252, CRLF, is_csv=True),
    "icd10": Layout(WINDOWS_1252, CRLF, is_csv=False),
}
SOURCES = tuple(LAYOUTS)


@dataclass(frozen=True)
class SourceFiles:
    """Files on shared storage, with one file or folder per source in ``paths``.

    ``landed`` files come from :func:`remitscope.sources.landing.land_deliveries` and store the
    ``file_id`` in every record. For other files, ``file_id`` is a hash of the path.

    Large files are split across tasks. An initial scan checks for line breaks in quoted fields;
    disable ``quoted_line_breaks`` to skip it if the files are known to have none.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    landed: bool = False
    quoted_line_breaks: bool = True

    def read(self, source: str) -> DataFrame:
        """Read ``file_id`` and the source's staging columns. A source without files has no rows."""
        layout = LAYOUTS[source]
        schema = schemas.STAGING[f"staging_{source}"]
        df = self._csv_records(source, schema) if layout.is_csv else self._lines(source)
        if layout.encoding == WINDOWS_1252:
            df = df.withColumns(
                {name: decode_windows_1252(name) for name in schema.names}
            )
        return df

    def listing(self) -> DataFrame:
        """List each file's source, path, length and modification time without reading content."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = union_all(
            reader.load(self._existing(source)).withColumn("source_name", F.lit(source))
            for source in self.paths
        )
        return files.select("source_name", "path", "length", "modificationTime")

    def exist(self) -> bool:
        """Return whether any source path exists."""
        return any(self._existing(source) for source in self.paths)

    def _csv_records(self, source: str, schema: StructType) -> DataFrame:
        """Map CSV fields to ``schema`` by position. Fill missing fields with '' and drop extras."""
        layout = LAYOUTS[source]
        encoding = LATIN_1 if layout.encoding == WINDOWS_1252 else layout.encoding
        dialect = {**_CSV_DIALECT, "lineSep": layout.line_ending}
        if self.quoted_line_breaks and not self.landed:
            lines = self._scan_lines(source, encoding)
            if not lines.filter(has_unclosed_quote(F.col("text"))).isEmpty():
                fields = F.from_csv(
                    sanitize_record(F.col("text")), schema.toDDL(), dialect
                )
                records = assemble_records(lines, layout.line_ending).withColumn(
                    "fields", fields
                )
                return records.select("file_id", "fields.*").fillna("")

        id_fields = [StructField("file_id", schemas.ID)] if self.landed else []
        records = self.spark.read.csv(
            self._existing(source),
            schema=StructType([*id_fields, *schema]),
            header=not self.landed,
            encoding=encoding,
            multiLine=self.landed,  # Landed files are small enough for one task each.
            recursiveFileLookup=True,
            **dialect,
        )
        file_id = F.col("file_id") if self.landed else _path_hash()
        return records.select(file_id.alias("file_id"), *schema.names).fillna("")

    def _lines(self, source: str) -> DataFrame:
        lines = self._scan_lines(source, LATIN_1)
        if not self.landed:
            return lines.selectExpr("file_id", "text AS raw_line")
        split_lines = lines.select(F.split("text", ",", limit=2).alias("halves"))
        return split_lines.selectExpr(
            "bigint(halves[0]) AS file_id", "halves[1] AS raw_line"
        )

    def _scan_lines(self, source: str, encoding: str) -> DataFrame:
        lines = self.spark.read.text(
            self._existing(source),
            lineSep=LAYOUTS[source].line_ending,
            recursiveFileLookup=True,
        )
        # The text reader doesn't decode, so its values still hold the file's raw bytes.
        content = F.col("value").cast("binary")
        text = (
            F.make_valid_utf8("value")
            if encoding == UTF_8
            else F.decode(content, encoding)
        )
        split = F.col("_metadata.file_block_start").alias("split")
        return lines.select(_path_hash().alias("file_id"), split, text.alias("text"))

    def _existing(self, source: str) -> list[str]:
        path = self.paths[source]
        return [path] if SharedPath(self.spark, path).exists() else []


def _path_hash() -> Column:
    return F.xxhash64("_metadata.file_path")
