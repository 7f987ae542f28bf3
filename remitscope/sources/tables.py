"""Read input tables from a folder of Parquet tables or from a published warehouse."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.sources.filesystem import SharedPath
from remitscope.sources.warehouse import (
    ConflictError,
    MissingTableError,
    Snapshot,
    Warehouse,
)

# Maps star schema tables to the names they are stored under in a plain folder.
STORED_NAMES = {
    "fact_claims": "stored_claims",
    "dim_doctors": "stored_doctors",
    "dim_procedures": "stored_procedures",
    "dim_departments": "stored_departments",
}
# Flags a warehouse whose surrogate keys were regenerated and won't match an external fact table.
FRESH_KEYS = "dimensions.fresh_keys"


class Staging(NamedTuple):
    """The three string-typed staging tables, named after their sources."""

    medicare: DataFrame
    hospitals: DataFrame
    icd10: DataFrame

    @classmethod
    def from_tables(cls, read: Callable[[str], DataFrame]) -> Staging:
        return cls(*[read(f"staging_{source}") for source in cls._fields])

    def by_table_name(self) -> dict[str, DataFrame]:
        return {f"staging_{source}": df for source, df in self._asdict().items()}


class Star(NamedTuple):
    """The fact table and the three dimensions it references."""

    claims: DataFrame
    doctors: DataFrame
    procedures: DataFrame
    departments: DataFrame

    @classmethod
    def from_tables(cls, read: Callable[[str], DataFrame]) -> Star:
        return cls(*[read(table) for table in STORED_NAMES])

    def by_table_name(self) -> dict[str, DataFrame]:
        return dict(zip(STORED_NAMES, self))


class Tables:
    """The tables at one location, which is a warehouse or a folder of ``<name>.parquet``.

    A warehouse is pinned to its current version, so all tables read through one instance belong
    together even if a job publishes meanwhile. If its fact holds several releases, ``year`` limits
    :attr:`claims` to one of them.
    """

    def __init__(self, spark: SparkSession, location: str, year: int | None = None):
        self._spark = spark
        self._year = year
        self._published = Warehouse(spark, location).snapshot()

    def __contains__(self, name: str) -> bool:
        if self._published.version:
            return name in self._published
        return (
            SharedPath(self._spark, self._published.location) / _file_name(name)
        ).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table, selecting only the columns of its declared schema if it has one."""
        return _select_declared_columns(self.read_whole(name), name)

    def read_whole(self, name: str) -> DataFrame:
        """Read a table with all its published columns, such as ``service_year`` or ``file_id``."""
        if self._published.version:
            return self._published.read(name)
        schema = schemas.TABLES.get(name)
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(
            _resolve_table_path(self._spark, self._published.location, name)
        )

    def read_unless_in(self, target: Snapshot, name: str) -> DataFrame:
        """Read a star schema table from ``target`` if present, falling back to this location."""
        if name in target:
            return target.read(name)
        if name == "fact_claims" and target.marks.get(FRESH_KEYS):
            raise ConflictError(
                f"The dimensions in {target.location} were numbered afresh, so the stored claims "
                "would point to the wrong rows. Publish the stored model with write_star first."
            )
        return self.read(name)

    def names(self) -> list[str]:
        """List all published tables, or the declared tables present in a plain folder."""
        if self._published.version:
            return self._published.table_names
        return [name for name in schemas.TABLES if name in self]

    def create_views(self) -> None:
        """Register each table as a temporary view with case-insensitive string collation."""
        for name in self.names():
            df = self.read_whole(name)
            string_columns = [
                column for column, dtype in df.dtypes if dtype == "string"
            ]
            collated = df.withColumns(
                {col: F.collate(col, "UTF8_LCASE") for col in string_columns}
            )
            collated.createOrReplaceTempView(name)

    @property
    def service_lines(self) -> DataFrame:
        return self.read("staging_medicare")

    @property
    def enforcement(self) -> DataFrame:
        return self.read("staging_hospitals")

    @property
    def code_lines(self) -> DataFrame:
        return self.read("staging_icd10")

    @property
    def staging(self) -> Staging:
        return Staging.from_tables(self.read)

    @property
    def claims(self) -> DataFrame:
        claims = self.read_whole("fact_claims")
        if self._year is not None:
            if "service_year" not in claims.columns:
                raise MissingTableError(
                    f"The claims in {self._published.location} have no years"
                )
            claims = self._published.read("fact_claims", self._year)
        return _select_declared_columns(claims, "fact_claims")

    @property
    def doctors(self) -> DataFrame:
        return self.read("dim_doctors")

    @property
    def procedures(self) -> DataFrame:
        return self.read("dim_procedures")

    @property
    def departments(self) -> DataFrame:
        return self.read("dim_departments")

    @property
    def star(self) -> Star:
        return Star(self.claims, self.doctors, self.procedures, self.departments)

    @property
    def deliveries(self) -> DataFrame:
        return self.read("source_files")

    @property
    def corrections(self) -> DataFrame:
        return self.read("claim_corrections")


def read_stream(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table in a plain folder as a stream of its existing and newly added files."""
    if Warehouse(spark, folder).snapshot().version:
        raise MissingTableError(
            f"A stream follows a plain folder, and {folder} is a warehouse"
        )
    parent, _, table = _resolve_table_path(spark, folder, name).rpartition("/")
    # The file stream source requires a folder or glob; the braces also allow a single-file table.
    pattern = f"{parent}/{{{table}}}"
    reader = spark.readStream.schema(schemas.TABLES[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    declared_columns = schemas.TABLES.get(name, df.schema).names
    return df if df.columns == declared_columns else df.select(*declared_columns)


def _resolve_table_path(spark: SparkSession, folder: str, table: str) -> str:
    path = SharedPath(spark, folder) / _file_name(table)
    if not path.exists():
        raise MissingTableError(f"No table {table!r}: {path.location} does not exist")
    return path.location


def _file_name(table: str) -> str:
    return f"{STORED_NAMES.get(table, table)}.parquet"
