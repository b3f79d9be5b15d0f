"""Tests that range-partitioned scans match standard window functions and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, spark_partition_id, zeroifnull

from tests.support import MICROSECOND, at, row_multiset
from tideline.functions.columns import local_frame
from tideline.operators.monitoring import compute_exact_percentiles
from tideline.operators.ordered import (
    RangePartitioning,
    asof_join,
    running_max,
    nearest_non_null,
    total,
    with_row_number,
)
from tideline.operators.versions import build_scd2_intervals

SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"


def make_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate rows with two hot keys (one null), many cold keys, tied timestamps, and long runs of null values."""
    rng = random.Random(num_rows)
    rows = []
    for row_id in range(num_rows):
        key = rng.choice(["hot", None, f"cold{rng.randrange(200)}"])
        timestamp = rng.choice([None, at(0), at(rng.randrange(90)) + MICROSECOND])
        rows.append(
            (
                key,
                timestamp,
                row_id,
                rng.randrange(-50, 50) if rng.random() < 0.02 else None,
            )
        )
    return rows


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize(
    "count, sampled_count", [(3000, 3000), (40, 3000), (3000, 0), (0, 0)]
)
def test_scan_matches_window_functions_regardless_of_sample(
    spark, keys, count, sampled_count
):
    df = local_frame(spark, make_skewed_rows(count), SCHEMA)
    partitioning = RangePartitioning.sampled(
        local_frame(spark, make_skewed_rows(sampled_count), SCHEMA),
        keys,
        ["time", "id"],
    )
    actual_df = partitioning.scan(
        df,
        before={
            "last": nearest_non_null("value"),
            "peak": running_max("value"),
            "sum": total("value"),
        },
        after={"next_id": nearest_non_null("id"), "next": nearest_non_null("value")},
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("time"), desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        last("value", True).over(preceding_window),
        F.max("value").over(preceding_window),
        zeroifnull(F.sum("value").over(preceding_window)),
        last("id").over(following_window),
        last("value", True).over(following_window),
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


@pytest.mark.parametrize("keys", [["key"], []], ids=["one key", "no key"])
def test_single_group_is_distributed_across_partitions(spark, keys):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(
            spark.range(20_000).selectExpr("id", "'same' AS key"), "n", ["id"], keys
        )
        partition_sizes = (
            numbered_df.filter("n = id + 1")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(count for _, count in partition_sizes) == 20_000
    assert max(count for _, count in partition_sizes) < 20_000 / 3


def test_asof_join_matches_brute_force_search(spark):
    probe_rows = [row for row in make_skewed_rows(900) if row[1]]
    versions = sorted(
        {
            (key, timestamp)
            for key, timestamp, _, _ in make_skewed_rows(200)
            if timestamp
        },
        key=lambda version: version[1],
    )
    joined_df = asof_join(
        local_frame(spark, probe_rows, SCHEMA),
        local_frame(spark, versions, "key string, since timestamp_ntz"),
        ["key"],
        "time",
        "since",
    )
    expected = []
    for key, timestamp, row_id, _ in probe_rows:
        version_starts = [
            valid_from
            for version_key, valid_from in versions
            if version_key == key and key is not None
        ]
        current_start = max(
            (valid_from for valid_from in version_starts if valid_from <= timestamp),
            default=None,
        )
        expected.append(
            (
                row_id,
                current_start,
                min(
                    (
                        valid_from
                        for valid_from in version_starts
                        if valid_from > timestamp
                    ),
                    default=None,
                ),
            )
        )
    assert row_multiset(
        joined_df.select("id", "in_force.since", "upcoming.since")
    ) == row_multiset(expected)


def test_scd2_interval_can_span_multiple_partitions(spark):
    versions = [
        (1, at(minute), "b" if 400 <= minute < 402 else None) for minute in range(900)
    ] + [(2, at(0), "a")]
    versions_df = local_frame(
        spark, versions, "id int, time timestamp_ntz, tier string"
    )
    assert row_multiset(
        build_scd2_intervals(versions_df, ["id"], "time", ["tier"])
    ) == row_multiset(
        [
            (1, None, at(0), at(400), False, 400),
            (1, "b", at(400), at(402), False, 2),
            (1, None, at(402), None, True, 498),
            (2, "a", at(0), None, True, 1),
        ]
    )


def test_exact_percentiles_use_nearest_rank_method(spark):
    rows = [("a", value // 2) for value in range(1000)] + [
        ("b", -5),
        ("b", 7),
        ("c", 3),
    ]
    df = local_frame(spark, rows, "key string, value bigint")
    percentiles_df = compute_exact_percentiles(
        df, ["key"], "value", {"median": 50, "p95": 95}
    )
    assert row_multiset(percentiles_df) == row_multiset(
        [("a", 1000, 249, 474), ("b", 2, -5, 7), ("c", 1, 3, 3)]
    )
