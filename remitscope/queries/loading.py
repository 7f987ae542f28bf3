"""Entry points for loading source files and running the end-to-end pipeline.

``data_dir`` contains either the deliveries table or raw files in the ``medicare``, ``hospitals``
and ``icd10`` directories. Single-source loaders also accept the path of a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope import rules
from remitscope.jobs import end_to_end, loading
from remitscope.jobs.reporting import ReportSettings
from remitscope.sources.files import SOURCES, SourceFiles
from remitscope.sources.filesystem import SharedPath
from remitscope.sources.landing import land_deliveries
from remitscope.sources.scratch import scratch_scope
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    state: str = rules.HOME_STATE,
    quoted_line_breaks: bool = True,
    **report_settings: int,
) -> DataFrame:
    """Build staging tables, a validated star schema and the revenue reports from source files.

    ``data_dir`` contains either the deliveries table or raw files in the ``medicare``,
    ``hospitals`` and ``icd10`` directories. An interrupted run resumes from its incomplete stage.
    """
    files = _source_folders(spark, data_dir, quoted_line_breaks)
    if files.exist():
        run_input = end_to_end.RunInput.from_files(files)
    else:
        run_input = end_to_end.RunInput.from_deliveries(
            Tables(spark, data_dir).deliveries
        )
    settings = ReportSettings(**report_settings)
    return end_to_end.files_to_reports(
        run_input, Warehouse(spark, warehouse), state, settings
    )


def load_staging(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all deliveries into the three staging tables and return file and row counts per source.

    All staging columns are strings, so malformed values cannot fail a load. Also publishes five
    ``load_check_*`` tables computed from the written data. A rerun overwrites all of these tables.
    """
    files = _source_folders(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft, scratch_scope(spark):
        if files.exist():
            deliveries = files.listing()
        else:
            deliveries = Tables(spark, data_dir).deliveries
            files = land_deliveries(deliveries)
        loading.load_staging(draft, files)
        return loading.build_load_summary(
            deliveries, draft.read("load_check_row_counts")
        )


def load_service_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the service-line files into 28 string columns without transforming values.

    Fields are mapped by position. Missing fields are empty, extra fields are dropped, and
    duplicates are kept. Publishes ``staging_medicare`` and returns its rows with their ``file_id``.
    """
    return _load_source(spark, data_dir, warehouse, "medicare")


def load_enforcement(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the Windows-1252 enforcement files into seven string columns.

    The files are not valid UTF-8, so decoding them as such would corrupt hospital names. Publishes
    ``staging_hospitals`` and returns its rows with their ``file_id``.
    """
    return _load_source(spark, data_dir, warehouse, "hospitals")


def load_code_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the fixed-width diagnosis files, one raw line per row.

    Descriptions contain commas, so lines are parsed by position downstream. Empty lines are kept.
    Publishes ``staging_icd10`` and returns its rows with their ``file_id``.
    """
    return _load_source(spark, data_dir, warehouse, "icd10")


def _load_source(
    spark: SparkSession, data_dir: str, warehouse: str | None, source: str
) -> DataFrame:
    files = _source_folders(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft, scratch_scope(spark):
        if SharedPath(spark, data_dir).is_file():
            files = SourceFiles(spark, {source: data_dir})
        elif not files.exist():
            files = land_deliveries(Tables(spark, data_dir).deliveries, [source])
        return loading.load_source(draft, files, source)


def _source_folders(
    spark: SparkSession, data_dir: str, quoted_line_breaks: bool = True
) -> SourceFiles:
    folders = {source: f"{data_dir}/{source}" for source in SOURCES}
    return SourceFiles(spark, folders, quoted_line_breaks=quoted_line_breaks)
