from dataclasses import replace

import pytest

from tests.support import (
    CONTACTS,
    ITEMS,
    at,
    row_multiset,
    column,
    items,
    run_timestamp,
)
from tideline import ColumnSpec, FrameSource, replicate
from tideline.catalog import specs_to_frame
from tideline.errors import CatalogMismatchError, LoadRejectedError
from tideline.functions.times import EPOCH
from tideline.loads.replicate import bootstrap, plan_loads, validate_tables
from tideline.operators.extract import with_run_timestamp
from tideline.operators.validation import schemas_to_live_columns, find_missing_columns
from tideline.sinks.event_log import read_events

CATALOG = [replace(ITEMS, table_name=name) for name in "abc"]
FIRST, SECOND = CATALOG[:2]


def make_frame_source(spark, **overrides):
    default_df = items(spark, (1, "a", at(1)))
    dfs_by_table = {
        spec.id: overrides.get(spec.table_name, default_df) for spec in CATALOG
    }
    return FrameSource(
        spark, {table_id: df for table_id, df in dfs_by_table.items() if df is not None}
    )


def test_first_run_creates_and_loads_tables_and_rerun_skips_them(spark, warehouse):
    source = make_frame_source(spark, c=items(spark))
    report_columns = ["table_name", "target_created", "load_mode", "cursor_after"]
    assert column(
        plan_loads(CATALOG, source, warehouse, bulk_threshold=0), "load_mode"
    ) == ["BULK", "BULK", "SKIP"]
    assert warehouse.tables() == []
    expected_first_run = [
        ("a", True, "INCREMENTAL", at(1)),
        ("b", True, "INCREMENTAL", at(1)),
        ("c", True, "SKIP", EPOCH),
    ]
    assert row_multiset(
        replicate(CATALOG, source, warehouse, run_timestamp(1)).select(report_columns)
    ) == row_multiset(expected_first_run)
    tables_before = warehouse.tables()
    expected_second_run = [
        (name, False, "SKIP", cursor) for name, _, _, cursor in expected_first_run
    ]
    assert row_multiset(
        replicate(CATALOG, source, warehouse, run_timestamp(2)).select(report_columns)
    ) == row_multiset(expected_second_run)
    assert warehouse.tables() == tables_before


def test_missing_table_or_column_fails_run_before_any_write(spark, warehouse):
    with pytest.raises(
        CatalogMismatchError,
        match="the source of shop.b lacks label; the source has no table shop.c",
    ):
        replicate(
            CATALOG,
            make_frame_source(spark, b=items(spark).drop("label"), c=None),
            warehouse,
            run_timestamp(1),
        )
    assert warehouse.tables() == []


def test_rejected_load_preserves_earlier_commits_and_skips_remaining_tables(
    spark, warehouse, tmp_path
):
    log_path = str(tmp_path / "log")
    with pytest.raises(LoadRejectedError, match="shop.b"):
        replicate(
            CATALOG,
            make_frame_source(spark, b=items(spark, (1, None, at(1)))),
            warehouse,
            run_timestamp(1),
            event_log=log_path,
        )
    events_df = read_events(spark, log_path).select(
        "partition_id", "status", "records_rejected", "records_written"
    )
    assert row_multiset(events_df) == row_multiset(
        [("shop.a", "SUCCESS", 0, 1), ("shop.b", "FAILED", 1, 0)]
    )
    assert [target.read().count() for target in warehouse.targets(CATALOG)] == [1, 0, 0]
    replicate(CATALOG, make_frame_source(spark), warehouse, run_timestamp(2))
    run_timestamps = [
        column(target.read(), "dw_run_timestamp")
        for target in warehouse.targets(CATALOG)
    ]
    assert run_timestamps == [
        [run_timestamp(1)],
        [run_timestamp(2)],
        [run_timestamp(2)],
    ]


def test_bootstrap_is_idempotent_and_skips_invalid_schema(spark, warehouse):
    catalog = [FIRST, SECOND, replace(ITEMS, schema_name="depot")]
    warehouse.target(FIRST).adopt(
        with_run_timestamp(items(spark, (1, "a", at(1))), run_timestamp(1))
    )

    def run_bootstrap():
        return row_multiset(
            bootstrap(
                catalog,
                warehouse,
                validate_tables(catalog, make_frame_source(spark), warehouse),
                run_timestamp(2),
            )
        )

    source_missing_row = ("depot", "items", "SOURCE_MISSING", None, None)
    assert run_bootstrap() == row_multiset(
        [
            source_missing_row,
            ("shop", "a", "WATERMARK_SYNC", None, at(1)),
            ("shop", "b", "TABLE_CREATION", 4, None),
            ("shop", "b", "WATERMARK_SYNC", None, EPOCH),
        ]
    )
    assert run_bootstrap() == row_multiset([source_missing_row])
    assert warehouse.target(SECOND).table.schema == SECOND.target_schema


def test_column_names_are_case_sensitive_except_for_crm_tables(spark):
    uppercase_spec = replace(
        ITEMS, columns=(ColumnSpec("ID", "BIGINT"), *ITEMS.columns[1:])
    )
    schemas = {
        ITEMS.id: ITEMS.source_schema,
        CONTACTS.id: CONTACTS.in_lower_case().source_schema,
    }
    missing_df = find_missing_columns(
        specs_to_frame(spark, [uppercase_spec, CONTACTS]),
        schemas_to_live_columns(spark, "target", schemas),
    )
    assert row_multiset(missing_df.filter("side = 'target'")) == row_multiset(
        [("shop", "items", "target", "ID", True)]
    )
    assert missing_df.filter("side = 'source' AND NOT table_exists").count() == 7
