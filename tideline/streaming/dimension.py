"""A slowly changing dimension (SCD Type 2) that handles out-of-order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tideline.catalog import TableSpec
from tideline.operators.extract import select_declared_columns
from tideline.operators.ordered import RangePartitioning, nearest_non_null
from tideline.operators.versions import get_latest_rows
from tideline.streaming.keyed import KeyedTable
from tideline.warehouse.table import Table


class VersionHistory:
    """Maintains one row per version, keyed by entity and marker, with ``valid_to`` and ``is_current``.

    The table is range-partitioned by entity, so a batch reads and re-sorts only the affected ranges.
    """

    def __init__(self, table: Table, spec: TableSpec):
        self._spec = spec
        self._entity = [
            name for name in spec.primary_keys if name != spec.marking_column
        ]
        self._versions = KeyedTable(table, self._entity[0], self._combine)

    def merge(self, versions_df: DataFrame) -> None:
        """Upsert versions, inserting new ones and overwriting existing ones."""
        self._versions.upsert(self._unplaced(versions_df))

    def writer(self, versions_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        return self._versions.follow(self._unplaced(versions_df), checkpoint)

    def read(self) -> DataFrame:
        return self._versions.read()

    def _unplaced(self, versions_df: DataFrame) -> DataFrame:
        """Add null SCD columns to incoming versions. A null ``is_current`` distinguishes them from stored rows."""
        valid_to = lit(None).cast(
            versions_df.schema[self._spec.marking_column].dataType
        )
        placeholders = {"valid_to": valid_to, "is_current": lit(None).cast("boolean")}
        return select_declared_columns(versions_df, self._spec).withColumns(
            placeholders
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        marker = self._spec.marking_column
        flagged_df = df.withColumn("_arrived", isnull("is_current"))
        versions_df = select_declared_columns(
            get_latest_rows(flagged_df, self._spec.primary_keys, ["_arrived"]),
            self._spec,
        )
        intervals_df = RangePartitioning.sampled(df, self._entity, [marker]).scan(
            versions_df, after={"valid_to": nearest_non_null(marker)}
        )
        return intervals_df.withColumn("is_current", isnull("valid_to"))
