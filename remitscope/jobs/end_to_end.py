"""End-to-end pipeline from source files to reports, in three checkpointed stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import rules
from remitscope.jobs import loading, modelling, reporting
from remitscope.plans import revenue
from remitscope.sources.files import SourceFiles
from remitscope.sources.landing import land_deliveries
from remitscope.sources.scratch import scratch_scope
from remitscope.sources.tables import Staging, Star
from remitscope.sources.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)


class RunInput(NamedTuple):
    """Pipeline input: a fingerprint for change detection and a callable that returns the files."""

    fingerprint: str
    files: Callable[[], SourceFiles]

    @classmethod
    def from_deliveries(cls, deliveries: DataFrame) -> RunInput:
        """Create an input from a deliveries table. Its files are landed lazily."""
        return cls(_fingerprint(deliveries), lambda: land_deliveries(deliveries))

    @classmethod
    def from_files(cls, files: SourceFiles) -> RunInput:
        """Create an input from files already on shared storage."""
        return cls(
            f"{_fingerprint(files.listing())}:{files.quoted_line_breaks}", lambda: files
        )


def files_to_reports(
    run_input: RunInput,
    warehouse: Warehouse,
    state: str = rules.HOME_STATE,
    settings: reporting.ReportSettings = reporting.ReportSettings(),
) -> DataFrame:
    """Run the load, model and report stages; return the published fact table's headline totals.

    Each stage publishes its tables together with a checkpoint recording its inputs. On restart, a
    stage is skipped if its inputs are unchanged and no other job has modified its tables.
    Otherwise it reruns from the beginning.
    """

    def load(draft: Draft) -> None:
        loading.load_staging(draft, run_input.files())

    def model(draft: Draft) -> None:
        modelling.build_star_schema(draft, Staging.from_tables(draft.read), state)

    def report(draft: Draft) -> None:
        star = Star.from_tables(draft.read)
        reporting.write_revenue_reports(draft, star, settings)
        draft.write("headline_totals", revenue.headline_totals(star.claims))

    stages = {load: run_input.fingerprint, model: state, report: repr(settings)}
    lineage: list[str] = []
    for stage, dependency in stages.items():
        lineage = [*lineage, dependency]
        checkpoint_key = f"files_to_reports.{stage.__name__}_stage"
        snapshot = warehouse.snapshot()
        if _is_checkpoint_valid(snapshot.marks.get(checkpoint_key), lineage, snapshot):
            log.info(
                "Skipping the %s stage, which is published already", stage.__name__
            )
            continue
        with scratch_scope(warehouse.spark), warehouse.draft() as draft:
            stage(draft)
            versions = {table: draft.stamp(table) for table in draft.table_names}
            output_versions = {
                table: version
                for table, version in versions.items()
                if version != snapshot.stamp(table)
            }
            draft.marks[checkpoint_key] = {
                "made_from": lineage,
                "made": output_versions,
            }
    return warehouse.read("headline_totals")


def _is_checkpoint_valid(
    checkpoint: dict | None, lineage: list[str], snapshot: Snapshot
) -> bool:
    if not checkpoint or checkpoint["made_from"] != lineage:
        return False
    return all(
        snapshot.stamp(table) == version
        for table, version in checkpoint["made"].items()
    )


def _fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of a DataFrame's rows."""
    row_count, digest = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first()
    return f"{row_count}:{digest}"
