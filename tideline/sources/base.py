"""The interface that loads use to read from a source system."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tideline.catalog import TableId, TableSpec
from tideline.operators.extract import filter_after_cursor, select_declared_columns
from tideline.operators.validation import schemas_to_live_columns


class Source(ABC):
    """Base class for source systems. Subclasses override operations they can run more efficiently than a full scan."""

    # Whether a retried task reads the same rows. If not, the rows must be materialized before any shuffle.
    is_repeatable = True

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def scan(self, spec: TableSpec) -> DataFrame:
        """Read the full table, selecting only the declared columns."""

    @abstractmethod
    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return the tables' actual column metadata, as reported by the source."""

    def read_after(
        self,
        spec: TableSpec,
        cursor: datetime,
        bulk: bool = False,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read rows with a marker strictly after the cursor, up to ``until``. ``bulk`` signals a high-volume read."""
        return filter_after_cursor(self.scan(spec), spec, cursor, until)

    def count_all(self, spec: TableSpec) -> DataFrame:
        """Return one row with ``source_rows``, the table's exact row count."""
        return self.scan(spec).selectExpr("count(*) AS source_rows")

    def count_after(self, spec: TableSpec, cursor: datetime) -> DataFrame:
        """Return one row with ``egress_volume``, the exact number of rows after the cursor."""
        return self.read_after(spec, cursor).selectExpr("count(*) AS egress_volume")

    def highest_marker(self, spec: TableSpec) -> datetime | None:
        df = self.scan(spec)
        return df.agg(F.max(spec.marker(df))).collect()[0][0]

    def pending_rows(self, spec: TableSpec, cursor: datetime) -> int:
        return self.count_after(spec, cursor).collect()[0].egress_volume


class FrameSource(Source):
    """A source backed by arbitrary DataFrames, such as catalog tables, views or other formats."""

    def __init__(self, spark: SparkSession, tables: Mapping[TableId, DataFrame]):
        super().__init__(spark)
        self._tables = tables

    def scan(self, spec: TableSpec) -> DataFrame:
        return select_declared_columns(self._tables[spec.id], spec)

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        schemas = {
            spec.id: self._tables[spec.id].schema
            for spec in specs
            if spec.id in self._tables
        }
        return schemas_to_live_columns(self.spark, "source", schemas)


class LowerCaseSource(Source):
    """A wrapper that lowercases another source's column names. ``source_specs`` use the original casing."""

    def __init__(self, source: Source, source_specs: Sequence[TableSpec]):
        super().__init__(source.spark)
        self.original = source
        self.is_repeatable = source.is_repeatable
        self._declared = {spec.id: spec for spec in source_specs}

    def spelled(self, spec: TableSpec) -> TableSpec:
        return self._declared[spec.id]

    def scan(self, spec: TableSpec) -> DataFrame:
        return _lowercase_columns(self.original.scan(self.spelled(spec)))

    def read_after(
        self,
        spec: TableSpec,
        cursor: datetime,
        bulk: bool = False,
        until: datetime | None = None,
    ) -> DataFrame:
        return _lowercase_columns(
            self.original.read_after(self.spelled(spec), cursor, bulk, until)
        )

    def count_all(self, spec: TableSpec) -> DataFrame:
        return self.original.count_all(self.spelled(spec))

    def count_after(self, spec: TableSpec, cursor: datetime) -> DataFrame:
        return self.original.count_after(self.spelled(spec), cursor)

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        live_df = self.original.live_columns([self.spelled(spec) for spec in specs])
        return live_df.withColumn("column_name", lower("column_name"))


def as_source(source: Source | DataFrame, spec: TableSpec) -> Source:
    return (
        FrameSource(source.sparkSession, {spec.id: source})
        if isinstance(source, DataFrame)
        else source
    )


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns))
