"""Source tables stored as Parquet files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tideline.catalog import TableSpec
from tideline.errors import CatalogMismatchError
from tideline.operators.extract import filter_after_cursor, select_declared_columns
from tideline.operators.validation import schemas_to_live_columns
from tideline.session import register_pickle_by_value
from tideline.sources.base import Source
from tideline.storage import FileSystem, arrow_file_system, escape_glob

log = logging.getLogger(__name__)

# Columns returned by Spark's binaryFile source, excluding partition columns.
_BINARY_FILE_COLUMNS = "path", "modificationTime", "length", "content"


class ParquetSource(Source):
    """Reads tables at ``<root>/<layout>`` with their stored types. Casting is left to the load.

    Raises :class:`CatalogMismatchError` if a declared column is missing from any file to be read, since
    Spark would read it as null. On a file system that PyArrow cannot open, only the first and newest
    files are validated, and a warning is logged.

    Spark cannot skip row groups on a timestamp without a time zone. If the tables are partitioned by
    the marker's date, pass that column as ``marker_date_column`` to enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "{schema}/{table}",
        marker_date_column: str | None = None,
    ):
        super().__init__(spark)
        self._root = root
        self._layout = layout
        self._marker_date_column = marker_date_column
        self._schemas: dict[str, tuple[tuple, StructType]] = {}

    def scan(self, spec: TableSpec) -> DataFrame:
        return self._declared(spec)

    def read_after(
        self,
        spec: TableSpec,
        cursor: datetime,
        bulk: bool = False,
        until: datetime | None = None,
    ) -> DataFrame:
        return filter_after_cursor(
            self._declared(spec, cursor, until), spec, cursor, until
        )

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        fs = FileSystem(self.spark, self._root)
        paths = {spec.id: self._path(spec) for spec in specs}
        schemas = {
            table_id: self._stored_schema(path)
            for table_id, path in paths.items()
            if fs.exists(path)
        }
        return schemas_to_live_columns(self.spark, "source", schemas)

    def _declared(
        self,
        spec: TableSpec,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        source_df = self._files(spec)
        path = self._path(spec)
        declared_df = select_declared_columns(
            self._of_days(source_df, since, until), spec
        )
        if len(source_df.inputFiles()) > 1 and _has_readable_footers(self.spark, path):
            files_df = (
                self.spark.read.format("binaryFile")
                .load(path)
                .drop(*_BINARY_FILE_COLUMNS)
            )
            _require_columns(self._of_days(files_df, since, until), declared_df.columns)
        return declared_df

    def _of_days(
        self, df: DataFrame, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        if since is None or self._marker_date_column not in df.columns:
            return df
        date_bounds = [
            lit(ts.date().isoformat()).cast("date")
            for ts in (since, until or datetime.max)
        ]
        marker_date = col(self._marker_date_column)
        return df.filter(
            marker_date.between(*date_bounds)
            if until
            else marker_date >= date_bounds[0]
        )

    def _path(self, spec: TableSpec) -> str:
        return f"{self._root}/{self._layout.format(schema=spec.schema_name, table=spec.table_name)}"

    def _files(self, spec: TableSpec) -> DataFrame:
        path = self._path(spec)
        if not FileSystem(self.spark, path).exists(path):
            raise CatalogMismatchError(f"the source has no table {spec.id}")
        return self.spark.read.schema(self._stored_schema(path)).parquet(path)

    def _stored_schema(self, path: str) -> StructType:
        """Return the table's schema. Inference runs Spark jobs, so it is cached until the table changes."""
        fs = FileSystem(self.spark, path)
        fingerprint = fs.modified_at(path), fs.size(path)
        if self._schemas.get(path, (None,))[0] != fingerprint:
            self._schemas[path] = fingerprint, _common_schema(self.spark, path)
        return self._schemas[path][1]


def _common_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema of a table's first file, limited to columns also present in its newest file."""
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < 2:
        return df.schema
    newest_path = (
        spark.read.format("binaryFile")
        .load(path)
        .agg(max_by("path", "modificationTime"))
        .first()[0]
    )
    newest_columns = (
        spark.read.option("basePath", path).parquet(escape_glob(newest_path)).columns
    )
    return StructType([field for field in df.schema if field.name in newest_columns])


def _has_readable_footers(spark: SparkSession, path: str) -> bool:
    try:
        arrow_file_system(FileSystem(spark, path).qualified(path))
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "only the first and the newest file of %s are checked for their columns: %s",
            path,
            error,
        )
        return False
    return True


def _require_columns(files_df: DataFrame, column_names: Sequence[str]) -> None:
    """Check Parquet footers for missing columns on the executors, ignoring the partition columns in ``files_df``."""
    required = {name.lower() for name in column_names} - {
        name.lower() for name in files_df.columns
    }

    def find_missing_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            fs, path = arrow_file_system(uri)
            if missing := required - {
                name.lower() for name in pq.read_schema(path, filesystem=fs).names
            }:
                yield pa.record_batch(
                    {"fault": [f"{uri} lacks {', '.join(sorted(missing))}"]}
                )

    register_pickle_by_value()
    if (
        error := files_df.select("_metadata.file_path")
        .mapInArrow(find_missing_columns, "fault string")
        .agg(F.min("fault"))
        .first()[0]
    ):
        raise CatalogMismatchError(error)
