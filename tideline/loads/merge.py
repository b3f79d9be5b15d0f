"""Current-state (SCD Type 1) tables, which reflect the updates and deletes that append-only loads cannot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.functions.columns import quote_identifiers, struct_of
from tideline.functions.times import timestamp
from tideline.operators.versions import get_latest_rows
from tideline.warehouse.table import Table, write_part

IS_DELETED = "is_deleted"


def init_current_state(
    table: Table, history_df: DataFrame, keys: Sequence[str], version_column: str
) -> Table:
    """Initialize a table with the latest row per key from an append-only history."""
    columns = [name for name in history_df.columns if name != RUN_TIMESTAMP_COLUMN]
    latest_df = get_latest_rows(history_df, keys, [version_column])
    return table.replace_with(
        latest_df.selectExpr(
            *quote_identifiers(columns), f"false AS {IS_DELETED}", RUN_TIMESTAMP_COLUMN
        )
    )


def merge_snapshot(
    table: Table,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    run_at: datetime,
) -> Table:
    """Merge a full source snapshot into the table, applying upserts and soft deletes in a single commit.

    A row is updated only if the incoming ``version_column`` is strictly greater. A key missing from the snapshot
    keeps its values and is soft-deleted until it reappears. Only changed rows get the new run timestamp,
    and the commit is skipped if nothing changed. Both sides of the join have one row per key.
    """
    columns = [
        name
        for name in table.schema.names
        if name not in (IS_DELETED, RUN_TIMESTAMP_COLUMN)
    ]
    value_struct = struct_of(name for name in columns if name not in keys)
    existing_df = table.read().select(
        *quote_identifiers(keys),
        value_struct.alias("_old"),
        IS_DELETED,
        RUN_TIMESTAMP_COLUMN,
    )
    latest_df = get_latest_rows(
        snapshot_df.select(*quote_identifiers(columns)), keys, [version_column]
    )
    incoming_df = latest_df.select(*quote_identifiers(keys), value_struct.alias("_new"))

    old, new = col("_old"), col("_new")
    should_upsert = old.isNull() | coalesce(
        new[version_column] > old[version_column], lit(False)
    )
    is_changed = should_upsert | (col(IS_DELETED) != new.isNull())
    resolved_df = existing_df.join(incoming_df, list(keys), "full").select(
        *quote_identifiers(keys),
        when(should_upsert, new).otherwise(old).alias("_row"),
        new.isNull().alias(IS_DELETED),
        when(is_changed, timestamp(run_at))
        .otherwise(col(RUN_TIMESTAMP_COLUMN))
        .alias(RUN_TIMESTAMP_COLUMN),
        is_changed.alias("_changed"),
    )
    merged_df = resolved_df.select("*", "_row.*").select(
        *quote_identifiers(table.schema.names), "_changed"
    )
    part, metrics = write_part(
        merged_df, table.new_folder(), omit=["_changed"], changes=count_if("_changed")
    )
    return table.commit(add=[part], remove=table.parts) if metrics["changes"] else table
