"""Tests for load planning and sketches on edge-case inputs, and for pruning in physical plans."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from tests.support import (
    ITEMS,
    MICROSECOND,
    START,
    VERSIONS,
    at,
    row_multiset,
    column,
    items,
    get_physical_plan,
    run_timestamp,
)
from tideline import ParquetSource, load_table
from tideline.functions.columns import local_frame
from tideline.functions.times import EPOCH
from tideline.operators import sketches
from tideline.plans.catch_up import plan_catch_up
from tideline.plans.slices import TimeSlices, plan_balanced_slices
from tideline.sinks.slices import write_slices
from tideline.storage import FileSystem
from tideline.warehouse.table import Part


def test_catch_up_keeps_tied_markers_in_same_run(spark):
    minutes = [0, 1, 2, 2, 3, 3, 3, 3, 3, 4, 5, 5, 5]
    markers_df = local_frame(
        spark,
        [("t", at(minute)) for minute in minutes],
        "table_name string, marker timestamp_ntz",
    )
    assert sorted(
        row[1:] for row in plan_catch_up(markers_df, at(0), budget_divisor=4).collect()
    ) == [
        (1, at(0), at(2), 3, False),
        (2, at(2), at(3), 5, True),
        (3, at(3), at(4), 1, False),
        (4, at(4), at(5), 3, False),
    ]
    assert plan_catch_up(markers_df, at(5), budget_divisor=4).isEmpty()


def test_skewed_markers_produce_empty_slices(spark):
    df = items(
        spark,
        *[
            (1, "a", timestamp)
            for timestamp in [None, EPOCH, *[at(1)] * 6, at(2), datetime.max]
        ],
    )
    assert sorted(map(tuple, plan_balanced_slices(df, ITEMS, EPOCH, 4).collect())) == [
        (1, EPOCH, at(1), 6),
        (2, at(1), at(1), 0),
        (3, at(1), at(1), 0),
        (4, at(1), datetime.max, 2),
    ]
    assert plan_balanced_slices(df, ITEMS, datetime.max, 4).isEmpty()


def test_written_slices_can_be_read_independently(spark, tmp_path):
    df = items(spark, *[(minute, "a", at(minute)) for minute in (0, 1, 10, 30)])
    manifest_df = write_slices(
        df, ITEMS, TimeSlices(START, timedelta(minutes=10)), str(tmp_path)
    )
    assert row_multiset(
        manifest_df.select("partition_id", "expected_records")
    ) == row_multiset([(1, 2), (2, 0), (3, 1)])
    assert column(spark.read.parquet(str(tmp_path / "rows/partition_id=1")), "id") == [
        1,
        10,
    ]


def test_single_pending_row_has_nonzero_estimate(spark):
    df = items(
        spark, *[(1, "a", at(0))] * 5000, (2, "a", at(0) + MICROSECOND), (3, "a", None)
    )
    estimates_df = sketches.estimate_pending(
        sketches.compute_marker_statistics(df, ITEMS), [EPOCH, at(0), at(1)]
    )
    all_pending, one_pending, none_pending = [
        row.estimated_pending for row in sorted(estimates_df.collect())
    ]
    assert (all_pending, none_pending) == (
        5001,
        0,
    ) and 1 <= one_pending <= 5002 / sketches.MARKER_QUANTILES
    assert sketches.estimate_pending(
        sketches.compute_marker_statistics(items(spark), ITEMS), [EPOCH]
    ).first()[3:] == (0, 0)


def test_sketches_from_separate_loads_are_mergeable(spark):
    def build_sketches(*rows):
        return sketches.build_daily_key_sketches(
            items(spark, *rows), col("changed_at"), {"labels": "label"}
        )

    sketches_df = build_sketches((1, "", at(0)), (2, "a", at(0))).union(
        build_sketches((3, "A", at(1)), (4, "a", at(1440)), (5, None, at(1)))
    )
    expected = [(date(2025, 3, 9), 4, 3, 3), (date(2025, 3, 10), 1, 1, 3)]
    assert row_multiset(
        sketches.estimate_key_cardinality(sketches_df, ["labels"])
    ) == row_multiset(expected)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, warehouse):
    bloom_filter = sketches.KeyBloomFilter.of(spark.range(100_000), ["id"])
    [part] = warehouse.table("s", "filter").append(bloom_filter.blocks).parts
    assert FileSystem(spark, part.folder).size(part.folder) < 3 * 100_000
    positives_df = bloom_filter.probe(spark.range(200_000), ["id"], "maybe").filter(
        "maybe"
    )
    true_positives, false_positives = positives_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 200


def test_parquet_source_prunes_partitions_and_columns(spark, tmp_path):
    df = items(spark, (1, "old", at(-1440)), (2, "tie", at(0)), (3, "new", at(1)))
    df.selectExpr("*", "date(changed_at) AS day").write.partitionBy("day").parquet(
        str(tmp_path / "shop/items")
    )
    source = ParquetSource(spark, str(tmp_path), marker_date_column="day")
    assert column(source.read_after(ITEMS, at(0)), "id") == [3]
    assert "Exchange" not in get_physical_plan(
        source.read_after(ITEMS, at(0), bulk=True)
    )
    count_plan = get_physical_plan(source.count_after(ITEMS, at(0)))
    assert (
        ">= 2025-03-09)]" in count_plan
        and "ReadSchema: struct<changed_at:timestamp_ntz>" in count_plan
    )


def test_key_conflict_check_skips_older_parts_for_new_versions(spark, warehouse):
    target = warehouse.target(VERSIONS)
    load_table(target, items(spark, (1, "a", at(1))), run_timestamp(1))
    assert target.rivals(Part("", 1, first_marker=at(2))) is None
    assert target.rivals(Part("", 1, first_marker=at(1))).count() == 1
