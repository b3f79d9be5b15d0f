"""Tests for the models on small, edge-case inputs. All company names are fictional."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.models import linking
from tideline.models.classifier import CategoryClassifier
from tideline.models.volume import forecast_daily_rows

PROFILE_SCHEMA = (
    "name string, industry string, country string, employees int, account_key string"
)


@pytest.mark.parametrize(
    "training, likeliest",
    [
        ([("x", "hot")] * 30 + [("y", "cold")] * 3 + [("y", None)] * 30, "hot"),
        ([("x", None)] * 5, None),
        ([], None),
    ],
    ids=["labels", "no labels", "no rows"],
)
def test_classifier_assigns_probability_to_every_row(
    spark, tmp_path, training, likeliest
):
    classifier = CategoryClassifier({"kind": col("kind")})
    model_path = str(tmp_path / "model")
    classifier.train(
        local_frame(spark, training, "kind string, label string"),
        col("label"),
        model_path,
    )
    input_df = local_frame(spark, [("x",), ("y",), ("unseen",), (None,)], "kind string")
    predictions = {
        row.kind: row for row in classifier.score(input_df, model_path).collect()
    }
    assert len(predictions) == 4 and all(
        0 <= row.probability <= 1 for row in predictions.values()
    )
    assert predictions["x"].likeliest == likeliest
    assert (
        not likeliest
        or predictions["x"].probability > 0.9 > 0.2 > predictions["y"].probability
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    monday = datetime(2025, 1, 6)
    daily_counts = {day: 2 if day % 7 >= 5 else 10 for day in range(56)} | {
        28: 500,
        57: 900,
    }
    rows = [
        ("busy", monday + timedelta(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    markers_df = local_frame(spark, rows, "table_name string, marker timestamp_ntz")
    forecast = sorted(
        forecast_daily_rows(
            markers_df, ["busy", "idle"], monday.date(), date(2025, 3, 2), 7
        ).collect()
    )
    assert [row.predicted_rows for row in forecast] == [10, 10, 10, 10, 10, 2, 2] + [
        0
    ] * 7


def test_linking_tolerates_typos_and_limits_candidates_for_common_names(
    spark, tmp_path
):
    customers = [
        (
            customer_id,
            "Common Name Ltd",
            "Retail",
            "North",
            customer_id,
            f"K{customer_id}",
        )
        for customer_id in range(1, 301)
    ]
    customers += [
        (400, "Common Name Ltd", "Mining", "South", 150, "K400"),
        (500, "Velbra Tiles & Co.", "Clay", "X", 9, "K"),
    ]
    accounts = [
        ("by size", "COMMON  NAME", "Retail", "North", 120, "K120"),
        ("by profile", "Common Nmae, Inc.", "Mining", "South", None, "K400"),
        ("by name", " velbra tles gruop", None, None, None, "K"),
        ("stranger", "Someone Else", "Retail", "North", 120, "none"),
        ("nameless", "!?", None, None, None, "none"),
    ]
    pairs_df = linking.generate_candidate_pairs(
        linking.materialize_profiles(
            local_frame(spark, accounts, f"id string, {PROFILE_SCHEMA}")
        ),
        linking.materialize_profiles(
            local_frame(spark, customers, f"customer_id bigint, {PROFILE_SCHEMA}")
        ),
    )
    assert pairs_df.count() < 12
    linking.train_linker(pairs_df, str(tmp_path / "model"))
    matches_df = linking.find_best_matches(
        pairs_df, str(tmp_path / "model"), min_score=0
    )
    assert row_multiset(matches_df.drop("match_score")) == row_multiset(
        [("by size", 120), ("by profile", 400), ("by name", 500)]
    )


def test_candidates_allow_two_typos_and_are_pruned_by_size_only_within_same_profile(
    spark,
):
    customers = [
        (customer_id, "Velbra Tiles Ltd", "Clay", "X", 90 + customer_id, "")
        for customer_id in range(1, 21)
    ]
    customers += [
        (30, "Velbra Tiles GmbH", "Clay", "X", 5_000, ""),
        (40, "Velbra Tiles Ltd", "Clay", "X", None, ""),
    ]
    accounts = [("a", "Welbra Tilez GmbH", "Clay", "X", 100, "")]
    pairs_df = linking.generate_candidate_pairs(
        linking.materialize_profiles(
            local_frame(spark, accounts, f"id string, {PROFILE_SCHEMA}")
        ),
        linking.materialize_profiles(
            local_frame(spark, customers, f"customer_id bigint, {PROFILE_SCHEMA}")
        ),
    )
    assert row_multiset(
        pairs_df.select("customer.customer_id", "core_edits")
    ) == row_multiset([(9, 2), (10, 2), (30, 2), (40, 2)])


def get_broadcast_subplans(plan):
    """Yield the build side of each broadcast hash join in a physical plan as a string."""
    if plan.nodeName() == "BroadcastHashJoin":
        yield (
            plan.left() if plan.buildSide().toString() == "BuildLeft" else plan.right()
        ).toString()
    for child_index in range(plan.children().size()):
        yield from get_broadcast_subplans(plan.children().apply(child_index))


def test_exploded_blocking_keys_are_not_broadcast(spark, monkeypatch):
    broadcast_subplans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        broadcast_subplans.extend(
            get_broadcast_subplans(writer._df._jdf.queryExecution().sparkPlan())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    accounts = [("a", "Welbra Tilez", "Clay", "X", 9, "")]
    customers = [(1, "Velbra Tiles Ltd", "Clay", "X", 9, "")]
    pairs_df = linking.generate_candidate_pairs(
        linking.materialize_profiles(
            local_frame(spark, accounts, f"id string, {PROFILE_SCHEMA}")
        ),
        linking.materialize_profiles(
            local_frame(spark, customers, f"customer_id bigint, {PROFILE_SCHEMA}")
        ),
    )
    assert row_multiset(
        pairs_df.select("account.id", "customer.customer_id")
    ) == row_multiset([("a", 1)])
    assert broadcast_subplans and not any(
        "Generate" in subplan for subplan in broadcast_subplans
    )
