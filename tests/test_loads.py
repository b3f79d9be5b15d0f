"""Tests for load behavior shared by Parquet and relational warehouses."""

from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    ITEMS,
    MICROSECOND,
    at,
    row_multiset,
    column,
    items,
    run_timestamp,
)
from tideline import (
    ColumnSpec,
    LoadOptions,
    ParquetSource,
    ParquetWarehouse,
    load_table,
    reload_table,
)
from tideline.errors import CatalogMismatchError
from tideline.loads.append import UNCHECKED_LOAD_OPTIONS, LoadOutcome
from tideline.operators.cursors import StateRow, build_state_df
from tideline.operators.extract import with_run_timestamp
from tideline.plans.backlog import LoadMode
from tideline.storage import new_folder


def test_lookback_without_new_rows_advances_stale_cursor(spark, warehouse):
    source_df = items(spark, (1, "a", at(10)), (2, "b", at(60)))
    warehouse.target(ITEMS).adopt(
        with_run_timestamp(source_df, run_timestamp(1))
    ).start_after(at(20))
    for run_number in (2, 3):
        result = load_table(
            warehouse.target(ITEMS),
            source_df,
            run_timestamp(run_number),
            LoadOptions(lookback=timedelta(minutes=30)),
        )
        assert (result.rows_written, result.cursor_after) == (0, at(60))
        assert warehouse.target(ITEMS).state == StateRow.of(
            ITEMS, at(60), run_timestamp(2)
        )


def test_source_types_are_cast_and_missing_column_fails_load_and_reload(
    spark, warehouse, tmp_path
):
    spec = replace(
        ITEMS,
        columns=(
            ColumnSpec("id", "INTEGER"),
            ColumnSpec("label", "TEXT"),
            ITEMS.columns[2],
        ),
    )
    source = ParquetSource(spark, str(tmp_path))
    source_path = str(tmp_path / "shop/items")
    items(spark, (1, "a", at(1))).write.parquet(source_path)
    load_table(warehouse.target(spec), source, run_timestamp(1))
    table_before = warehouse.target(spec).table
    for mode in ("append", "overwrite"):
        items(spark, (2, "b", at(2))).withColumnRenamed("label", "title").write.mode(
            mode
        ).parquet(source_path)
        for load_fn in (load_table, reload_table):
            with pytest.raises(CatalogMismatchError, match="lacks label"):
                load_fn(warehouse.target(spec), source, run_timestamp(2))
    assert warehouse.target(spec).table == table_before and row_multiset(
        table_before.read()
    ) == row_multiset([(1, "a", at(1), run_timestamp(1))])


def test_missing_column_fails_only_loads_reading_affected_partition(
    spark, warehouse, tmp_path
):
    spec = replace(
        ITEMS, columns=(ITEMS.columns[0], ColumnSpec("label", "TEXT"), ITEMS.columns[2])
    )
    root = tmp_path / "landing zone"
    timestamps = [at(0) + timedelta(days=day) for day in range(3)]
    for item_id, (timestamp, column_name) in enumerate(
        zip(timestamps, ["label", "title", "label"])
    ):
        partition_df = items(
            spark, (item_id, "a", timestamp + MICROSECOND)
        ).withColumnRenamed("label", column_name)
        partition_df.write.parquet(f"{root}/shop/items/day={timestamp.date()}")
    source = ParquetSource(spark, str(root), marker_date_column="day")
    for load_fn in (load_table, reload_table):
        with pytest.raises(
            CatalogMismatchError, match=f"{timestamps[1].date()}.* lacks label"
        ):
            load_fn(warehouse.target(spec), source, run_timestamp(1))
    assert warehouse.target(spec).read().isEmpty()
    assert column(source.read_after(spec, timestamps[2]), "id") == [2]


def test_primary_key_conflict_is_detected_in_batch_with_wide_key_range(
    spark, warehouse, either_join
):
    load_table(
        warehouse.target(ITEMS),
        items(spark, *[(item_id, "a", at(1)) for item_id in range(0, 100, 2)]),
        run_timestamp(1),
    )
    batch_df = items(spark, *[(item_id, "b", at(2)) for item_id in (-1, 50, 51, 999)])
    result = load_table(warehouse.target(ITEMS), batch_df, run_timestamp(2))
    assert (result.outcome, result.offending_rows) == (LoadOutcome.REFUSED, 1)


def test_missing_cursor_is_rebuilt_from_target(spark, warehouse):
    target = warehouse.target(ITEMS).adopt(
        with_run_timestamp(items(spark, (1, "a", at(1))), run_timestamp(1))
    )
    assert target.cursor is None
    load_table(target, items(spark, (1, "a", at(1)), (2, "b", at(2))), run_timestamp(2))
    assert column(target.read(), "dw_run_timestamp") == [
        run_timestamp(1),
        run_timestamp(2),
    ]


def test_failed_write_commits_no_partial_data(spark, warehouse):
    source_df = spark.range(1000).selectExpr(
        "id", "'a' AS label", f"TIMESTAMP_NTZ'{at(1)}' AS changed_at"
    )
    failing_df = source_df.selectExpr(
        "id", "IF(id = 999, raise_error('disk lost'), label) AS label", "changed_at"
    )
    with pytest.raises(Exception, match="disk lost"):
        load_table(
            warehouse.target(ITEMS),
            failing_df,
            run_timestamp(1),
            LoadOptions(bulk_threshold=0),
        )
    assert warehouse.target(ITEMS).read().isEmpty()
    assert (
        load_table(warehouse.target(ITEMS), source_df, run_timestamp(2)).rows_written
        == 1000
    )


def test_new_column_requires_schema_evolution_and_must_be_nullable(spark, warehouse):
    load_table(warehouse.target(ITEMS), items(spark, (1, "a", at(1))), run_timestamp(1))
    source_df = items(spark, (1, "a", at(1)), (2, "b", at(2))).selectExpr(
        "*", "'new' AS note"
    )
    with pytest.raises(CatalogMismatchError):
        warehouse.target(ITEMS.with_column(ColumnSpec("note", "TEXT", "no"))).widen()
    target = warehouse.target(ITEMS.with_column(ColumnSpec("note", "TEXT")))
    with pytest.raises(CatalogMismatchError):
        load_table(target, source_df, run_timestamp(2))
    target.widen()
    load_table(target, source_df, run_timestamp(2))
    assert row_multiset(target.read()) == row_multiset(
        [
            (1, "a", at(1), None, run_timestamp(1)),
            (2, "b", at(2), "new", run_timestamp(2)),
        ]
    )


@pytest.mark.parametrize(
    "pending, mode",
    [(0, "SKIP"), (1, "INCREMENTAL"), (200_000, "INCREMENTAL"), (200_001, "BULK")],
)
def test_load_mode_boundaries(pending, mode):
    assert LoadMode.for_rows(pending) == mode


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 6), max_size=12),
    st.lists(st.integers(0, 6), max_size=2),
    st.sampled_from([0, 100]),
)
def test_successive_loads_match_single_load_in_both_modes(
    spark, minutes, cutoffs, bulk_threshold
):
    target = ParquetWarehouse(spark, new_folder(spark, "warehouse")).target(
        replace(ITEMS, primary_keys=())
    )
    rows = [(1, "same", at(minute)) for minute in minutes]
    cursors = []
    for cutoff in [*cutoffs, 6]:
        source_df = items(spark, *[row for row in rows if row[2] <= at(cutoff)])
        cursors.append(
            load_table(
                target,
                source_df,
                run_timestamp(1),
                replace(UNCHECKED_LOAD_OPTIONS, bulk_threshold=bulk_threshold),
            ).cursor_after
        )
    assert row_multiset(target.read().drop("dw_run_timestamp")) == row_multiset(rows)
    assert cursors == sorted(cursors)
