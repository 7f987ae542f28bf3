"""Land deliveries, which arrive as rows of binary content, as files that Spark can scan.

Delivery sizes are heavily skewed. One file per delivery would produce millions of small files and
a few huge ones that are each read by a single task. Records are instead packed into evenly sized
files that keep the source's encoding and line ending, with each record prefixed by its ``file_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.operators.partitioning import repartition_small_input
from remitscope.sources.files import LATIN_1, LAYOUTS, LF, SOURCES, Layout, SourceFiles
from remitscope.sources.records import QUOTED_FIELD, sanitize_record
from remitscope.sources.scratch import scratch_location


def land_deliveries(
    deliveries: DataFrame,
    sources: Sequence[str] = SOURCES,
    records_per_file: int = 100_000,
) -> SourceFiles:
    """Write the deliveries of ``sources`` to shared scratch space as CSV or text files.

    The input is scanned once, and Spark's commit protocol makes task retries safe.
    """

    def apply_by_source(
        transform: Callable[[Column, Layout], Column], value: Column
    ) -> Column:
        cases = [
            F.when(F.col("source_name") == source, transform(value, LAYOUTS[source]))
            for source in sources
        ]
        return F.coalesce(*cases)

    files = deliveries.filter(F.col("source_name").isin(*sources))
    # Thousands of deliveries fit in a row group, so even one split per core can leave most idle.
    files = repartition_small_input(files, ["file_id"], splits_per_core=2)
    records = apply_by_source(_split_records, F.decode("content", LATIN_1))
    line = F.concat_ws(
        ",", "file_id", apply_by_source(_format_for_text_sink, F.col("record"))
    )
    spark = deliveries.sparkSession
    folder = scratch_location(spark, "landing")
    (
        files.select("source_name", "file_id", F.explode(records).alias("record"))
        .select("source_name", F.encode(line, LATIN_1).cast("string").alias("line"))
        .write.partitionBy("source_name")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder, lineSep=LF)
    )
    paths = {source: f"{folder}/source_name={source}" for source in sources}
    return SourceFiles(spark, paths, landed=True)


def _split_records(text: Column, layout: Layout) -> Column:
    """Split file content into lines or, for CSV, into the non-empty records after the header."""
    terminator = rf"(?:{layout.line_ending}|\z)"
    if not layout.is_csv:
        return F.regexp_extract_all(text, F.lit(rf"(?s)(?!\z)(.*?){terminator}"))
    quoted_field = rf"(?<=,|{layout.line_ending}){QUOTED_FIELD}(?=,|{terminator})"
    record = rf'(?:[^"\r\n]++|{quoted_field}|(?!{terminator}).)*+'
    # The header matches outside the capture group, so it is removed along with the empty lines.
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"(?s)(?:\A.*?|({record})){terminator}")), ""
    )


def _format_for_text_sink(record: Column, layout: Layout) -> Column:
    """Format a record for landing, omitting the trailing LF that the text sink adds."""
    sanitized = sanitize_record(record) if layout.is_csv else record
    return F.concat(sanitized, F.lit(layout.line_ending.removesuffix(LF)))
