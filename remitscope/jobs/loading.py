"""Load source files into string-typed staging tables and run post-load checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.profiling import count_conditions
from remitscope.plans import staging_checks
from remitscope.session import run_concurrently
from remitscope.sources.files import SOURCES, SourceFiles
from remitscope.sources.tables import Staging
from remitscope.sources.warehouse import Draft


def load_source(draft: Draft, files: SourceFiles, source: str) -> DataFrame:
    """Overwrite a source's staging table with the rows from its files."""
    return draft.write(f"staging_{source}", files.read(source))


def load_staging(draft: Draft, files: SourceFiles) -> Staging:
    """Overwrite the three staging tables, then run five load checks on them and write the results."""
    steps = [partial(load_source, draft, files, source) for source in SOURCES]
    staging = Staging(*run_concurrently(draft.spark, steps))
    draft.write_all(
        {
            "load_check_row_counts": staging_checks.staging_row_counts(staging),
            "load_check_missing_npi": staging_checks.missing_key_count(
                staging.medicare
            ),
            "load_check_distinct_keys": staging_checks.distinct_key_counts(
                staging.medicare
            ),
            "load_check_actions": staging_checks.action_distribution(staging.hospitals),
            "load_check_longest_line": staging_checks.max_line_length(staging.icd10),
        }
    )
    return staging


def build_load_summary(deliveries: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the number of files delivered and rows written for each source."""
    source_filters = {source: F.col("source_name") == source for source in SOURCES}
    return count_conditions(deliveries, source_filters, "source", "files").join(
        row_counts, "source"
    )
