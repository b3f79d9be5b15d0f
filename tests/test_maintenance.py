from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    ITEMS,
    START,
    VERSIONS,
    at,
    row_multiset,
    column,
    items,
    run_timestamp,
)
from tideline import ParquetSource, load_table
from tideline.errors import LoadRejectedError, TidelineError, VerificationError
from tideline.functions.times import EPOCH
from tideline.jobs.recovery import SimulatedCrash, crash_at
from tideline.loads import maintenance
from tideline.loads.append import UNCHECKED_LOAD_OPTIONS, LoadOutcome
from tideline.loads.backfill import backfill
from tideline.loads.merge import merge_snapshot, init_current_state
from tideline.loads.repair import reload_days
from tideline.operators.cursors import StateRow, build_state_df
from tideline.operators.extract import with_run_timestamp
from tideline.operators.skew import SkewAwareLookup
from tideline.plans.slices import TimeSlices

SLICES = TimeSlices(START, timedelta(minutes=10))


def make_loaded_target(spark, warehouse, spec, *batches):
    target = warehouse.target(spec)
    for run_number, rows in enumerate(batches, start=1):
        load_table(
            target,
            items(spark, *rows),
            run_timestamp(run_number),
            UNCHECKED_LOAD_OPTIONS,
        )
    return target


def test_delete_propagation_resumes_after_crash_and_rewrites_only_affected_parts(
    spark, warehouse, either_join
):
    unaffected_part = make_loaded_target(
        spark,
        warehouse,
        VERSIONS,
        [(1, "a", at(1))],
        [(2, "b", at(2)), (2, "c", at(3))],
    ).table.parts[0]
    make_loaded_target(
        spark,
        warehouse,
        ITEMS,
        [(1, "kept", at(1)), (2, "gone", at(1)), (9, "stray", at(1))],
    )

    def run_deletes(**kwargs):
        targets = dict(zip(["versions", "items"], warehouse.targets([VERSIONS, ITEMS])))
        source_df = items(spark, (1, "other", at(5)))
        return maintenance.propagate_deletes(
            source_df, "id", targets, warehouse.table("audit", "erased"), **kwargs
        )

    with pytest.raises(SimulatedCrash):
        run_deletes(progress=crash_at(LoadOutcome.COMMITTED))
    assert row_multiset(run_deletes().read()) == row_multiset(
        [(2, 2, 1, run_timestamp(2))]
    )
    assert column(warehouse.target(ITEMS).read(), "label") == ["kept", "stray"]
    assert (
        warehouse.target(VERSIONS).table.parts,
        warehouse.target(VERSIONS).cursor,
    ) == ((unaffected_part,), at(3))
    tables_before = warehouse.tables()
    run_deletes()
    assert warehouse.tables() == tables_before


def test_archiving_resumes_after_crash_without_data_loss_or_duplicates(
    spark, warehouse
):
    rows = [
        (1, "old", at(1)),
        (1, "force", at(5)),
        (1, "later", at(6)),
        (2, "only", at(1)),
        (3, "new", at(9)),
    ]
    make_loaded_target(spark, warehouse, VERSIONS, rows)

    def run_archive(**kwargs):
        return maintenance.archive_superseded(
            warehouse.target(VERSIONS), warehouse.table("old", "v"), at(5), **kwargs
        )

    with pytest.raises(SimulatedCrash):
        run_archive(progress=crash_at(LoadOutcome.COMMITTED))
    for _ in range(2):
        assert column(run_archive().read(), "label") == ["old"]
        assert column(warehouse.target(VERSIONS).read(), "label") == [
            "force",
            "later",
            "new",
            "only",
        ]


def test_rolled_back_runs_can_be_reloaded(spark, warehouse):
    batches = [[(run_number, "a", at(run_number))] for run_number in (1, 2, 3)]
    first_part = make_loaded_target(spark, warehouse, ITEMS, *batches).table.parts[0]
    other_state = StateRow.of(VERSIONS, at(7), run_timestamp(7))
    warehouse.upsert_state(
        build_state_df(
            spark, [StateRow.of(ITEMS, at(50), run_timestamp(9)), other_state]
        )
    )

    assert maintenance.rollback_runs(
        warehouse, warehouse.target(ITEMS), run_timestamp(2)
    ) == (2, 2)
    assert warehouse.target(ITEMS).table.parts == (first_part,)
    assert row_multiset(warehouse.state()) == row_multiset(
        [StateRow.of(ITEMS, at(1), run_timestamp(1)), other_state]
    )
    assert maintenance.rollback_runs(
        warehouse, warehouse.target(ITEMS), run_timestamp(2)
    ) == (0, 0)
    assert (
        load_table(
            warehouse.target(ITEMS), items(spark, *sum(batches, [])), run_timestamp(4)
        ).rows_written
        == 2
    )
    maintenance.rollback_runs(warehouse, warehouse.target(ITEMS), run_timestamp(1))
    assert warehouse.target(ITEMS).state == StateRow.of(ITEMS, EPOCH, None)


def test_compaction_minimizes_file_count_and_skips_compacted_months(spark, warehouse):
    january_rows = [(i, "jan", datetime(2025, 1, 31, 23)) for i in range(250)]
    february_rows = [(300 + i, "feb", datetime(2025, 2, 1)) for i in range(100)]
    target = make_loaded_target(spark, warehouse, ITEMS, january_rows, february_rows)
    rows_before = row_multiset(target.read())
    maintenance.compact_by_month(target, max_file_rows=100)
    layout_df = maintenance.summarize_monthly_layout(target).select(
        "marker_month", "row_count", "file_count"
    )
    assert row_multiset(layout_df) == row_multiset(
        [(date(2025, 1, 1), 250, 3), (date(2025, 2, 1), 100, 1)]
    )
    assert row_multiset(target.read()) == rows_before

    compacted_table = target.table
    maintenance.compact_by_month(target, max_file_rows=100)
    assert target.table == compacted_table
    load_table(
        target, items(spark, (999, "feb", datetime(2025, 2, 2))), run_timestamp(3)
    )
    maintenance.compact_by_month(target, max_file_rows=100)
    assert target.table.parts[0] == compacted_table.parts[0] and [
        part.rows for part in target.table.parts
    ] == [250, 101]
    assert maintenance.rollback_runs(warehouse, target, run_timestamp(3)) == (1, 1)
    assert row_multiset(target.read()) == rows_before


def test_backfill_resumes_from_first_incomplete_slice(spark, warehouse):
    warehouse.upsert_state(build_state_df(spark, [StateRow.of(ITEMS, at(45), None)]))
    source_df = items(
        spark, *[(minute, "a", at(minute)) for minute in (-15, 10, 11, 45, 46)]
    )

    def run_backfill(run_at, df=source_df, **kwargs):
        return backfill(
            warehouse.target(ITEMS),
            warehouse.table("backfills", "items"),
            df,
            SLICES,
            run_at,
            **kwargs,
        )

    with pytest.raises(SimulatedCrash):
        run_backfill(
            run_timestamp(1),
            slices_per_scan=2,
            progress=crash_at(LoadOutcome.STAGED, 3),
        )
    with pytest.raises(VerificationError):
        run_backfill(run_timestamp(2), source_df.filter("id != 11"))
    for run_number in (3, 4):
        run_backfill(run_timestamp(run_number))
    target = warehouse.target(ITEMS)
    expected = {
        -15: run_timestamp(1),
        10: run_timestamp(1),
        11: run_timestamp(3),
        45: run_timestamp(3),
    }
    assert row_multiset(target.read().select("id", "dw_run_timestamp")) == row_multiset(
        expected.items()
    )
    assert target.cursor == at(45)
    with pytest.raises(TidelineError, match="copy again"):
        backfill(
            target,
            warehouse.table("backfills", "again"),
            source_df,
            SLICES,
            run_timestamp(5),
        )


def test_reload_days_replaces_only_requested_days(spark, warehouse):
    first_part = make_loaded_target(
        spark, warehouse, ITEMS, [(1, "stale", at(0))]
    ).table.parts[0]
    target = make_loaded_target(
        spark, warehouse, ITEMS, [(2, "stale", at(1440)), (3, "gone", at(1450))]
    )
    with pytest.raises(LoadRejectedError, match="other days"):
        reload_days(
            target,
            items(spark, (1, "moved", at(1440))),
            [at(1440).date()],
            run_timestamp(2),
        )
    rows = [
        (1, "fresh", at(0)),
        (2, "fresh", at(1440)),
        (4, "late", at(1445)),
        (5, "next", at(1451)),
    ]
    reload_days(target, items(spark, *rows), [at(1440).date()], run_timestamp(2))
    assert row_multiset(target.read().drop("changed_at")) == row_multiset(
        [
            (1, "stale", run_timestamp(1)),
            (2, "fresh", run_timestamp(2)),
            (4, "late", run_timestamp(2)),
        ]
    )
    assert (target.table.parts[0], target.cursor) == (first_part, at(1450))


def test_snapshot_merge_applies_inserts_updates_soft_deletes_and_reinserts(
    spark, warehouse
):
    history_df = items(
        spark,
        (1, "old", at(1)),
        (1, "same", at(2)),
        (2, "old", at(1)),
        (3, "gone", at(1)),
    )
    table = init_current_state(
        warehouse.table("s", "current"),
        with_run_timestamp(history_df, run_timestamp(1)),
        ["id"],
        "changed_at",
    )
    snapshot_df = items(spark, (1, "other", at(2)), (2, None, at(3)), (4, "new", at(1)))
    merged_table = merge_snapshot(
        table, snapshot_df, ["id"], "changed_at", run_timestamp(2)
    )
    assert row_multiset(merged_table.read().drop("changed_at")) == row_multiset(
        [
            (1, "same", False, run_timestamp(1)),
            (2, None, False, run_timestamp(2)),
            (3, "gone", True, run_timestamp(2)),
            (4, "new", False, run_timestamp(2)),
        ]
    )
    assert (
        merge_snapshot(
            merged_table, snapshot_df, ["id"], "changed_at", run_timestamp(3)
        )
        == merged_table
    )
    table_after_reinsert = merge_snapshot(
        merged_table,
        snapshot_df.union(history_df),
        ["id"],
        "changed_at",
        run_timestamp(4),
    )
    assert row_multiset(table_after_reinsert.read().filter("id = 3")) == row_multiset(
        [(3, "gone", at(1), False, run_timestamp(4))]
    )


def test_backfill_and_reload_days_prune_source_partitions(spark, warehouse, tmp_path):
    source_df = items(spark, *[(day, "a", at(day * 1440)) for day in range(8)])
    source_df.selectExpr("*", "date(changed_at) AS day").write.partitionBy(
        "day"
    ).parquet(str(tmp_path / "shop/items"))
    partition_counts = []

    class ParquetSourceSpy(ParquetSource):
        def read_after(self, *args, **kwargs):
            df = super().read_after(*args, **kwargs)
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            partition_counts.append(scan.selectedPartitions().partitionCount())
            return df

    source = ParquetSourceSpy(spark, str(tmp_path), marker_date_column="day")
    target = warehouse.target(ITEMS)
    backfill(
        target,
        warehouse.table("b", "items"),
        source,
        TimeSlices(START, timedelta(days=1)),
        run_timestamp(1),
        2,
    )
    assert len(partition_counts) == 4 and max(partition_counts) <= 3
    reload_days(
        target, source, [at(day * 1440).date() for day in (1, 6, 7)], run_timestamp(2)
    )
    assert partition_counts[4:] == [2, 3] and column(
        target.read().filter(f"dw_run_timestamp > '{run_timestamp(1)}'"), "id"
    ) == [1, 6, 7]


def test_attached_files_are_not_copied_or_modified_but_rows_can_be_deleted(
    spark, warehouse, tmp_path
):
    with_run_timestamp(
        items(spark, (1, "a", at(1)), (2, "b", at(2))), run_timestamp(1)
    ).write.parquet(str(tmp_path / "old"))
    warehouse.target(ITEMS).attach(str(tmp_path / "old"))
    target = warehouse.target(ITEMS)
    assert target.starting_cursor() == at(2) and not list(
        tmp_path.glob("warehouse/**/*.parquet")
    )
    maintenance.delete_keys(target, SkewAwareLookup.stored(spark.range(2, 3), ["id"]))
    assert (
        column(target.read(), "id") == [1]
        and spark.read.parquet(str(tmp_path / "old")).count() == 2
    )
    assert target.table.expired_folders(datetime.max) == []
