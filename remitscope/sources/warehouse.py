"""Write-audit-publish for plain Parquet tables, with atomic multi-table commits.

A job writes every table to a new folder, validates the output, and then publishes one small
manifest that lists the folders of the new version::

    <location>/<table>/<unique id>/part-*.parquet
    <location>/_versions/0000000007.json

Readers use the latest manifest, so a failed or cancelled job leaves the previous version intact,
and a rerun replaces tables instead of duplicating rows. Files are never overwritten or deleted.
A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from remitscope.operators.amendments import (
    PRECEDENCE_FIELD,
    apply_amendments,
    build_amendment,
)
from remitscope.session import run_concurrently
from remitscope.sources.filesystem import SharedPath
from remitscope.sources.scratch import scratch_location

log = logging.getLogger(__name__)


class MissingTableError(KeyError):
    """The requested table does not exist in the folder or warehouse."""


class ConflictError(ValueError):
    """A job would invalidate data that another job has published in the same warehouse."""


class Snapshot:
    """One version of a warehouse, isolated from later commits.

    ``marks`` holds commit metadata that jobs publish with their tables, such as the last applied
    micro-batch. A table may have integer-keyed partitions (``part``), such as years, that can be
    replaced independently.
    """

    def __init__(self, spark: SparkSession, location: str, manifest: dict):
        self.spark = spark
        self.location = location
        self.version: int = manifest["version"]
        self.marks: dict = manifest["marks"]
        self._tables: dict = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, table: str, part: int | None = None) -> DataFrame:
        """Read a table or one of its partitions, with amendments applied."""
        base_df = self.unamended(table, part)
        if not (amendments := self._tables[table].get("amendments")):
            return base_df
        schema = StructType([*base_df.schema, PRECEDENCE_FIELD])
        amendments_df = self._read_paths(schema, amendments["paths"])
        return apply_amendments(
            base_df, amendments_df, amendments["key"], amendments["inherited"]
        )

    def unamended(self, table: str, part: int | None = None) -> DataFrame:
        """Read a table's base rows, without the changes made by :meth:`Draft.amend`."""
        if table not in self:
            raise MissingTableError(
                f"No table {table!r} is published in {self.location}"
            )
        paths = self._tables[table]["paths"]
        selected_paths = [path for path in paths if part in (None, paths[path])]
        return self._read_paths(self.schema(table), selected_paths)

    def stamp(self, table: str) -> str | None:
        """Return a token that changes whenever rows are written to a table, or None if unwritten."""
        return self._tables.get(table, {}).get("stamp")

    def get(self, table: str, default: DataFrame) -> DataFrame:
        """Read a table, or return ``default`` if it does not exist."""
        return self.read(table) if table in self else default

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _read_paths(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{p}" for p in paths]
        )


class Draft(Snapshot):
    """The uncommitted next version. Its writes are visible only to itself until published."""

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "paths": {}})

    def add_column(self, table: str, column: StructField) -> None:
        """Add a column to a table's schema if missing. It reads as null for existing rows."""
        if column.name not in self.schema(table).names:
            self._tables[table]["schema"] = self.schema(table).add(column).jsonValue()

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table and return its written rows."""
        self.leave_out(table)
        return self.append(table, df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def append(self, table: str, df: DataFrame, part: int | None = None) -> DataFrame:
        """Append rows to a table or one of its partitions, and return the written rows."""
        self.declare(table, df.schema)
        schema = self.schema(table)
        if {f.name: f.dataType for f in schema} != {
            f.name: f.dataType for f in df.schema
        }:
            raise ValueError(
                f"{table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        folder = self._write_folder(table, df)
        self._tables[table]["paths"][folder] = part
        return self._read_paths(schema, [folder])

    def append_where(
        self, table: str, df: DataFrame, condition: Column, part: int | None = None
    ) -> DataFrame:
        """Append the rows matching ``condition`` to a declared table, and return the rest.

        ``df`` is computed and written once. It may have more columns than the table.
        """
        folder = self._write_folder(
            table, df.withColumn("met", condition.eqNullSafe(True)), "met"
        )

        def get_partition_paths(name: str) -> list[str]:
            exists = SharedPath(self.spark, f"{self.location}/{folder}/{name}").exists()
            return [f"{folder}/{name}"] if exists else []

        self._tables[table]["paths"].update(
            dict.fromkeys(get_partition_paths("met=true"), part)
        )
        return self._read_paths(df.schema, get_partition_paths("met=false"))

    def amend(
        self,
        table: str,
        keys: DataFrame,
        upserts: DataFrame,
        inherited: Sequence[str] = (),
    ) -> None:
        """Delete the rows matching ``keys`` and apply ``upserts`` to an unpartitioned table.

        Only the changes are written, and they are merged on read until the table is rewritten. A
        null in an ``inherited`` column falls back to the value in the :meth:`unamended` row.
        """
        default_entry = {"key": keys.columns, "inherited": list(inherited), "paths": []}
        paths = self._tables[table].setdefault("amendments", default_entry)["paths"]
        paths.append(
            self._write_folder(table, build_amendment(keys, upserts, step=len(paths)))
        )

    def compact(self, table: str) -> None:
        """Rewrite a table as one folder per partition, with its amendments applied."""
        partitions = (
            set(self._tables[table]["paths"].values()) if table in self else set()
        )
        partition_dfs = {part: self.read(table, part) for part in partitions or [None]}
        stamp = self.stamp(table)
        self.leave_out(table)
        for part, df in partition_dfs.items():
            self.append(table, df, part)
        self._tables[table]["stamp"] = stamp  # Compaction does not change the data.

    def leave_out(self, table: str, part: int | None = None) -> None:
        """Drop a table or one of its partitions from this version, without deleting its files."""
        if part is None:
            self._tables.pop(table, None)
        elif table in self:
            paths = self._tables[table]["paths"]
            self._tables[table]["paths"] = {
                path: n for path, n in paths.items() if n != part
            }

    def publish(self) -> None:
        """Commit this draft as the current version. Fails if another writer committed first."""
        manifest = {
            "version": self.version + 1,
            "marks": self.marks,
            "tables": self._tables,
        }
        manifest_path = f"{self.location}/_versions/{manifest['version']:010d}.json"
        SharedPath(self.spark, manifest_path).create_text(json.dumps(manifest))
        self.version += 1
        log.info("Published version %d of %s", self.version, self.location)

    def _write_folder(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        self._tables[table]["stamp"] = folder
        return folder


class Warehouse:
    """A namespace of published tables. The location defaults to scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or scratch_location(spark, "warehouse")).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest published version, which is empty for a new warehouse."""
        return Snapshot(self.spark, self.location, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.snapshot().read(table)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Start the next version, and publish it if the block exits without an error."""
        draft = Draft(self.spark, self.location, self._latest_manifest())
        yield draft
        draft.publish()

    def _latest_manifest(self) -> dict:
        latest = SharedPath(self.spark, f"{self.location}/_versions").last_match(
            "*.json"
        )
        if latest is None:
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(latest.read_text())
