"""Count a table's total or pending rows and choose its load mode."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tideline.catalog import TABLE_KEY, TableSpec
from tideline.functions.columns import local_frame, union_all
from tideline.functions.times import timestamp
from tideline.sources.base import Source

# Tables with more pending rows than this are loaded in bulk mode.
BULK_THRESHOLD = 200_000


class LoadMode(StrEnum):
    SKIP = "SKIP"
    INCREMENTAL = "INCREMENTAL"
    BULK = "BULK"

    @classmethod
    def for_rows(
        cls, pending_count: int, bulk_threshold: int = BULK_THRESHOLD
    ) -> LoadMode:
        return (
            cls.BULK
            if pending_count > bulk_threshold
            else cls.INCREMENTAL if pending_count else cls.SKIP
        )


def load_mode(count_column: str, bulk_threshold: int = BULK_THRESHOLD) -> Column:
    """Return the column expression equivalent of :meth:`LoadMode.for_rows`."""
    return expr(
        f"CASE WHEN {count_column} > {bulk_threshold} THEN '{LoadMode.BULK}' "
        f"WHEN {count_column} > 0 THEN '{LoadMode.INCREMENTAL}' ELSE '{LoadMode.SKIP}' END AS load_mode"
    )


def count_rows(
    catalog: Sequence[TableSpec], **readers: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Return one row per table with an exact row count from each of ``readers``. No data columns are read."""
    tagged_dfs = [
        read(spec).select(*spec.labels(), lit(side).alias("side"))
        for spec in catalog
        for side, read in readers.items()
    ]
    # Add a placeholder row that matches no side, so empty tables still appear in the result.
    placeholder_df = local_frame(
        tagged_dfs[0].sparkSession,
        [(*spec.id, "") for spec in catalog],
        tagged_dfs[0].schema,
    )
    count_exprs = [expr(f"count_if(side = '{side}') AS {side}") for side in readers]
    return (
        union_all([placeholder_df, *tagged_dfs]).groupBy(*TABLE_KEY).agg(*count_exprs)
    )


def count_pending(tables: Iterable[tuple[TableSpec, Source, datetime]]) -> DataFrame:
    """Return each table's cursor and pending row count (``egress_volume``). Only marker columns are read."""
    return union_all(
        source.count_after(spec, cursor).select(
            *spec.labels(),
            lit(spec.marking_column).alias("marking_column"),
            timestamp(cursor).alias("highest_watermark"),
            "egress_volume",
        )
        for spec, source, cursor in tables
    )


def with_load_mode(
    pending_counts_df: DataFrame, bulk_threshold: int = BULK_THRESHOLD
) -> DataFrame:
    """Add a ``load_mode`` column based on each table's ``egress_volume``."""
    return pending_counts_df.select("*", load_mode("egress_volume", bulk_threshold))


def summarize_modes(load_modes_df: DataFrame) -> DataFrame:
    """Return the table count per load mode and the total pending rows for each source."""
    return load_modes_df.groupBy("schema_name").agg(
        expr("count(*) AS total_tables"),
        *[
            expr(f"count_if(load_mode = '{mode}') AS {mode.lower()}_tables")
            for mode in LoadMode
        ],
        expr("sum(egress_volume) AS pending_rows"),
    )
