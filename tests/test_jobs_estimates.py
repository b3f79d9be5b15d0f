"""Tests that compare approximate job results with exact counts and evaluate models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from itertools import pairwise
from statistics import mean

import pytest

from tests.support import query_duckdb, row_multiset
from tideline.functions.times import EPOCH
from tideline.jobs import loads, monitoring, planning, predictions, quality


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


def markers(folder) -> dict[str, list[datetime]]:
    return dict(
        query_duckdb(
            folder,
            "SELECT table_name, list(marker ORDER BY marker) FROM source_markers GROUP BY 1",
        )
    )


def is_within_rank_tolerance(
    sorted_values: list, value, expected_rank: float, tolerance: float
) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= expected_rank <= max_rank + tolerance
    )


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for label, score in labeled_scores if not label)
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for label, score in labeled_scores
        if label
    ]
    return mean(doubled_ranks) / 2 / len(negative_scores)


def test_backlog_estimates_are_within_one_percent(spark, folder):
    markers_by_table = markers(folder)
    rows = planning.estimate_backlog(spark, str(folder)).collect()
    assert len(rows) == len(markers_by_table) * len(planning.SAMPLE_CURSORS)
    for row in rows:
        timestamps = markers_by_table[row.table_name]
        pending_count = len(timestamps) - bisect_right(
            timestamps, row.highest_watermark
        )
        assert row.estimated_rows == len(timestamps) >= row.estimated_pending
        assert abs(row.estimated_pending - pending_count) <= math.ceil(
            len(timestamps) / 100
        )
        assert (row.estimated_pending == 0) == (pending_count == 0)


def test_balanced_slices_have_even_sizes_and_exact_counts(spark, folder):
    timestamps = [
        marker for marker in markers(folder)["order_status_history"] if marker > EPOCH
    ]
    slices = sorted(planning.balanced_slice_bounds(spark, str(folder)).collect())
    assert [row.partition_id for row in slices] == list(range(1, 33))
    assert (slices[0].partition_start, slices[-1].partition_end) == (
        EPOCH,
        timestamps[-1],
    )
    assert all(
        first.partition_end == second.partition_start
        for first, second in pairwise(slices)
    )
    for partition_id, start, end, record_count in slices:
        assert is_within_rank_tolerance(
            timestamps,
            end,
            partition_id * len(timestamps) / 32,
            0.002 * len(timestamps) + 1,
        )
        assert record_count == bisect_right(timestamps, end) - bisect_right(
            timestamps, start
        )


def test_hot_keys_includes_all_frequent_values_and_excludes_rare_values(spark, folder):
    rows = planning.hot_keys(spark, str(folder)).collect()
    for table, key in planning.SPLIT_KEYS.items():
        exact_counts = dict(
            query_duckdb(
                folder,
                f"SELECT {key}, count(*) FROM {'_'.join(table)} WHERE {key} IS NOT NULL GROUP BY 1",
            )
        )
        total_rows = sum(exact_counts.values())
        estimated_counts = {
            row.key_value: row.estimated_rows
            for row in rows
            if row.table_name == table.table_name
        }
        assert {
            value for value, count in exact_counts.items() if count >= total_rows / 100
        } <= estimated_counts.keys()
        for value, estimate in estimated_counts.items():
            assert exact_counts[value] >= total_rows / 200 and abs(
                estimate - exact_counts[value]
            ) <= math.ceil(total_rows / 1000)


def test_key_cardinalities_are_within_five_percent(spark, folder):
    query = "SELECT recorded_at::DATE, list(order_id), list(source_event_id) FROM ops_order_status_history GROUP BY 1"
    rows = sorted(monitoring.approx_key_cardinality(spark, str(folder)).collect())
    seen_order_ids, seen_event_ids = set(), set()
    for row, (day, order_ids, event_ids) in zip(
        rows, sorted(query_duckdb(folder, query)), strict=True
    ):
        seen_order_ids.update(order_ids)
        seen_event_ids.update(event_ids)
        assert (row.marker_date, row.row_count) == (day, len(order_ids))
        for estimate, exact_count in zip(
            row[2:],
            map(len, [set(order_ids), set(event_ids), seen_order_ids, seen_event_ids]),
        ):
            assert abs(estimate - exact_count) <= max(3, exact_count / 20)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = """SELECT split_part(source_event_id, '-', 1),
                      list_sort(list(epoch_us(recorded_at) - epoch_us(occurred_at)))
               FROM ops_order_status_history WHERE recorded_at > '1970-01-01' GROUP BY 1"""
    rows = sorted(monitoring.arrival_lag_percentiles(spark, str(folder)).collect())
    for row, (feed, lags) in zip(
        rows, sorted(query_duckdb(folder, query)), strict=True
    ):
        assert (row.feed, row.row_count, row.max_lag_micros) == (
            feed,
            len(lags),
            lags[-1],
        )
        for quantile, lag in zip([0.5, 0.95, 0.99], row[2:5]):
            assert is_within_rank_tolerance(
                lags, lag, quantile * len(lags), 0.001 * len(lags) + 1
            )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    loaded_keys = set(
        query_duckdb(folder, "SELECT order_id, updated_at FROM dw_orders")
    )
    rows = quality.key_presence_precheck(spark, str(folder)).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        query_duckdb(folder, "SELECT order_id, updated_at FROM ops_orders")
    )
    assert all(row.maybe_loaded for row in rows if row[:2] in loaded_keys)
    false_positive_flags = [
        row.maybe_loaded for row in rows if row[:2] not in loaded_keys
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5


def test_load_metrics_match_written_rows(spark, folder):
    markers_by_table = markers(folder)
    rows = loads.load_metrics(spark, str(folder)).collect()
    assert {row.table_name for row in rows} == markers_by_table.keys()
    for row in rows:
        pending_markers = [
            marker
            for marker in markers_by_table[row.table_name]
            if marker > datetime(2025, 3, 1)
        ]
        assert row[2:6] == (
            len(pending_markers),
            math.ceil(len(pending_markers) / 10_000),
            pending_markers[0],
            pending_markers[-1],
        )
        assert row.bytes_written > 0


def test_volume_forecast_beats_the_training_mean(spark, data_root):
    folder = data_root / "sf0.1"
    rows = predictions.forecast_load_volume(spark, str(folder)).collect()
    markers_by_table = markers(folder)
    for table in ("order_status_history", "orders", "revenue_postings"):
        daily_counts = Counter(marker.date() for marker in markers_by_table[table])
        training_mean = (
            sum(
                count
                for day, count in daily_counts.items()
                if date(2025, 1, 1) <= day <= date(2025, 4, 16)
            )
            / 106
        )
        forecast = {
            row.marker_date: row.predicted_rows
            for row in rows
            if row.table_name == table
        }
        assert sorted(forecast) == [date(2025, 4, day) for day in range(17, 31)]
        forecast_mae = mean(
            abs(predicted - daily_counts[day]) for day, predicted in forecast.items()
        )
        assert forecast_mae <= 0.75 * mean(
            abs(training_mean - daily_counts[day]) for day in forecast
        )


def test_late_arrival_model_meets_auc_and_calibration_thresholds(spark, folder):
    labeled_scores = [
        row[1:]
        for row in predictions.predict_late_arrival(spark, str(folder)).collect()
    ]
    assert area_under_curve(labeled_scores) >= 0.7
    assert (
        1 / 1.5
        <= mean(score for _, score in labeled_scores)
        / mean(is_late for is_late, _ in labeled_scores)
        <= 1.5
    )


def test_anomaly_classifier_meets_auc_and_accuracy_thresholds(spark, folder):
    rows = predictions.classify_status_anomaly(spark, str(folder)).collect()
    assert (
        area_under_curve(
            [(row.anomaly_type is not None, row.anomaly_probability) for row in rows]
        )
        >= 0.85
    )
    assert (
        mean(row.predicted_type == row.anomaly_type for row in rows if row.anomaly_type)
        >= 0.8
    )


def test_account_matching_meets_precision_and_recall_thresholds(spark, data_root):
    folder = data_root / "sf0.1"
    query = """
        SELECT id, list(customer_id) FILTER (customer_id IS NOT NULL) FROM (
            SELECT typed.*, created_at AS opened FROM accounts
            WHERE unfit_columns = '' AND modified_at IS NOT NULL AND created_at IS NOT NULL
            QUALIFY rank() OVER (PARTITION BY typed.id ORDER BY (modified_at, response_id, record_position) DESC) = 1
        ) LEFT JOIN current_customers ON upper(trim(accountnumber)) = upper(trim(account_number))
        WHERE opened >= '2025-03-01' GROUP BY 1"""
    ground_truth = {
        account_id: customer_ids or []
        for account_id, customer_ids in query_duckdb(folder, query)
    }
    rows = predictions.match_accounts_to_customers(spark, str(folder)).collect()
    assert sorted(row.id for row in rows) == sorted(ground_truth)
    true_positives = sum(row.customer_id in ground_truth[row.id] for row in rows)
    assert true_positives >= 0.9 * sum(map(bool, ground_truth.values()))
    assert true_positives >= 0.9 * sum(row.customer_id is not None for row in rows)
