"""Test reports and audits against hand-computed expected rows and column types."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    ITEMS,
    MICROSECOND,
    VERSIONS,
    at,
    row_multiset,
    items,
    run_timestamp,
)
from tideline import ColumnSpec
from tideline.catalog import specs_to_frame
from tideline.functions.columns import local_frame
from tideline.functions.times import EPOCH
from tideline.operators import (
    cursors,
    ledger,
    monitoring,
    profiling,
    reconcile,
    status_events,
    validation,
    versions,
)
from tideline.operators.extract import with_batch_numbers, with_run_timestamp
from tideline.plans import backlog

DAY, HOUR = 1440, 3_600_000_000
TIMESTAMP_TYPE = "timestamp_ntz"
SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)
EVENT_SCHEMA = (
    f"order_status_event_id long, order_id long, previous_status string, new_status string, occurred_at {TIMESTAMP_TYPE}, "
    f"recorded_at {TIMESTAMP_TYPE}, source_event_id string, sla_due_at {TIMESTAMP_TYPE}"
)
LOADED_SCHEMA = (
    f"table_name string, marker {TIMESTAMP_TYPE}, dw_run_timestamp {TIMESTAMP_TYPE}"
)


def assert_result(result, expected_types: str, *expected_rows: tuple) -> None:
    assert " ".join(dtype for _, dtype in result.dtypes) == expected_types
    assert row_multiset(result) == row_multiset(expected_rows)


def test_finds_missed_rows_at_or_before_cursor(spark):
    markers = [at(1), at(2), at(5), at(5) + MICROSECOND, None]
    source = items(
        spark,
        *[(item_id, "a", marker) for item_id, marker in enumerate(markers, start=1)],
    )
    missed = reconcile.find_missed_rows(
        source, items(spark, (1, "other", at(0))), ITEMS, at(5), ["id"]
    )
    assert_result(
        missed.select("id", "reason"),
        "bigint string",
        (2, "BELOW_CURSOR"),
        (3, "AT_CURSOR"),
    )
    assert reconcile.find_missed_rows(
        items(spark), source, ITEMS, at(5), ["id"]
    ).isEmpty()


def test_reconciliation_classifies_pending_missed_deleted_and_different_rows(spark):
    matching_row = (1, "new", at(2))
    source = items(
        spark,
        (1, "old", at(1)),
        matching_row,
        (2, None, at(3)),
        (3, "c", at(5)),
        (4, "d", at(5) + MICROSECOND),
    )
    target = items(spark, matching_row, (2, "b", at(1)), (5, "gone", at(1)))
    assert_result(
        reconcile.reconcile_current_rows(
            source, target, ITEMS, at(5), "id", "changed_at"
        ),
        f"bigint string string {TIMESTAMP_TYPE} {TIMESTAMP_TYPE}",
        (2, "DIFFERENT", "changed_at,label", at(3), at(1)),
        (3, "MISSED", None, at(5), None),
        (4, "PENDING", None, at(5) + MICROSECOND, None),
        (5, "DELETED", None, None, at(1)),
    )


def test_daily_reconciliation_detects_content_mismatch_with_equal_totals(spark):
    source = items(
        spark,
        (1, "a", at(0)),
        (4, "b", at(1)),
        (7, None, at(DAY)),
        (8, "later", at(DAY) + MICROSECOND),
    )
    target = items(spark, (2, "a", at(0)), (3, "b", at(1)), (7, None, at(DAY)))
    assert_result(
        reconcile.reconcile_days(source, target, ITEMS, "id"),
        "date bigint bigint bigint bigint boolean",
        (SUNDAY, 2, 2, 5, 5, False),
        (MONDAY, 1, 1, 7, 7, True),
    )
    assert reconcile.reconcile_days(source, items(spark), ITEMS, "id").isEmpty()


def test_orphan_check_ignores_null_foreign_keys(spark):
    children = items(
        spark, (1, "a", at(1)), (9, "b", at(3)), (9, "c", at(2)), (None, "d", at(0))
    )
    parents = items(spark, (1, "p", at(0)), (1, "p", at(1)), (None, "p", at(0)))
    orphans = reconcile.find_orphan_keys(children, "id", "changed_at", parents, "id")
    assert_result(orphans, f"bigint bigint {TIMESTAMP_TYPE}", (9, 2, at(2)))
    assert (
        reconcile.find_orphan_keys(
            children, "id", "changed_at", items(spark), "id"
        ).count()
        == 2
    )


def test_account_matching_ignores_case_and_surrounding_spaces(spark):
    accounts = [(" a1", None), ("b", "X"), ("c", "X"), ("C ", "X"), ("d", "X")]
    customers = [("A1", "X"), ("B", "Y"), ("C", "X"), ("E", "X")]
    assert_result(
        reconcile.reconcile_accounts(
            local_frame(spark, accounts, "accountnumber string, billingcountry string"),
            local_frame(spark, customers, "account_number string, country string"),
        ),
        "string bigint bigint string",
        ("A1", 1, 1, "MATCHED"),
        ("B", 1, 1, "COUNTRY_DIFFERS"),
        ("C", 2, 1, "SEVERAL"),
        ("D", 1, 0, "ONLY_CRM"),
        ("E", 0, 1, "ONLY_OPS"),
    )


def test_profiling_distinguishes_nulls_from_empty_strings_and_includes_empty_tables(
    spark,
):
    df = items(spark, (1, "", None), (1, "é😀", None), (2, None, None))
    assert_result(
        profiling.profile_columns([(ITEMS, df), (VERSIONS, items(spark))]).drop(
            "schema_name"
        ),
        "string string bigint bigint bigint bigint int",
        ("items", "id", 3, 0, 2, 2, None),
        ("items", "label", 3, 1, 2, 1, 2),
        ("items", "changed_at", 3, 3, 0, 0, None),
        *[("versions", name, 0, 0, 0, 0, None) for name in VERSIONS.column_names],
    )


def test_marker_evaluation_reports_ties_and_out_of_order_values(spark):
    df = items(
        spark,
        (1, "a", at(5)),
        (2, "a", at(5)),
        (3, "a", at(4)),
        (4, "a", EPOCH),
        (5, "a", at(6)),
    )
    assert_result(
        profiling.evaluate_marker_candidates(
            [profiling.MarkerCandidates("t", df, "id", ["changed_at"])]
        ),
        "string string bigint bigint bigint bigint bigint",
        ("t", "changed_at", 1, 2, 2, 1, 60_000_000),
    )


def test_finds_gaps_in_serial_column(spark):
    df = items(spark, *[(item_id, "a", at(item_id)) for item_id in (3, 4, 6, 10)])
    gaps = profiling.find_serial_gaps(df, "id", "changed_at")
    assert_result(
        gaps,
        f"bigint bigint bigint {TIMESTAMP_TYPE} {TIMESTAMP_TYPE}",
        (5, 5, 1, at(4), at(6)),
        (7, 9, 3, at(6), at(10)),
    )


def test_value_drift_counts_nulls_and_returns_null_distance_for_empty_input(spark):
    baseline = items(spark, (1, "a", None), (1, "b", None))
    current = items(spark, (1, "a", None), *[(1, None, None)] * 3)
    expected_types = "string bigint bigint bigint double"
    assert_result(
        profiling.compute_value_drift(current, baseline, ["label"]),
        expected_types,
        ("label", 1, 1, 3, 0.75),
    )
    assert_result(
        profiling.compute_value_drift(items(spark), baseline, ["label"]),
        expected_types,
        ("label", 0, 2, 0, None),
    )


def test_conversion_check_uses_corrected_effective_rate_with_one_cent_tolerance(spark):
    rates = [
        ("SPOT", "9", SUNDAY, at(0)),
        ("SPOT", "1.005", SUNDAY, at(1)),
        ("CLOSING", "7", MONDAY, at(2)),
    ]
    postings = [
        (MONDAY, "EUR", "1.02"),
        (MONDAY, "EUR", "1.03"),
        (date(2025, 3, 8), "EUR", "1"),
        (MONDAY, "USD", "0.98"),
    ]
    postings_df = local_frame(
        spark,
        [
            (n, at(0), day, currency, "USD", Decimal(1), Decimal(amount))
            for n, (day, currency, amount) in enumerate(postings)
        ],
        f"posting_id long, posted_at {TIMESTAMP_TYPE}, posting_date date, document_currency string, company_currency string, "
        "amount_doc decimal(18,2), amount_company decimal(18,2)",
    )
    rates_df = local_frame(
        spark,
        [
            ("EUR", "USD", rate_type, Decimal(rate), *times)
            for rate_type, rate, *times in rates
        ],
        "from_currency string, to_currency string, rate_type string, rate decimal(18,8), rate_date date, "
        f"updated_at {TIMESTAMP_TYPE}",
    )
    assert_result(
        ledger.find_conversion_errors(postings_df, rates_df).drop(
            "posting_date", "amount_company"
        ),
        "bigint date decimal(18,8) decimal(38,2) string",
        (1, SUNDAY, Decimal("1.005"), Decimal("1.01"), "MISMATCH"),
        (2, None, None, None, "NO_RATE"),
        (3, None, 1, 1, "MISMATCH"),
    )


def test_opportunities_are_traced_through_current_orders_and_postings(spark):
    opportunities = [("o", "Won", "EUR", 100), ("idle", "Won", "EUR", None)]
    orders = [(1, at(0), "idle"), (1, at(1), "o"), (2, at(0), "o"), (3, at(0), None)]
    postings = [
        (1, at(0), 1, "EUR", 99),
        (1, at(1), 1, "EUR", 30),
        (2, at(0), 1, "USD", 5),
        (3, at(0), None, "EUR", 1),
    ]
    posting_key = f"posting_id long, posted_at {TIMESTAMP_TYPE}"
    assert_result(
        ledger.trace_opportunities(
            local_frame(
                spark,
                opportunities,
                "id string, stagename string, currencyisocode string, amount long",
            ),
            local_frame(
                spark,
                orders,
                f"order_id long, updated_at {TIMESTAMP_TYPE}, opportunity_ref string",
            ),
            local_frame(
                spark,
                postings,
                f"{posting_key}, order_ref long, document_currency string, amount_doc long",
            ),
        ),
        "string string string" + " bigint" * 6,
        (*opportunities[0], 2, 2, 30, 1, 70),
        (*opportunities[1], 0, 0, 0, 0, None),
    )


def test_run_history_flags_only_gaps_over_36_hours(spark):
    second_run = run_timestamp(1) + timedelta(hours=36)
    third_run = run_timestamp(1) + timedelta(hours=72) + MICROSECOND
    rows = [
        ("t", at(1), run_timestamp(1)),
        ("t", at(9), run_timestamp(1)),
        ("t", at(5), second_run),
        ("t", at(10), third_run),
    ]
    assert_result(
        monitoring.build_run_history(local_frame(spark, rows, LOADED_SCHEMA)),
        f"string {TIMESTAMP_TYPE} bigint {TIMESTAMP_TYPE} {TIMESTAMP_TYPE} bigint {TIMESTAMP_TYPE} {TIMESTAMP_TYPE} boolean",
        ("t", run_timestamp(1), 2, at(1), at(9), 2, at(9), None, False),
        ("t", second_run, 1, at(5), at(5), 3, at(9), run_timestamp(1), False),
        ("t", third_run, 1, at(10), at(10), 4, at(10), second_run, True),
    )


def test_freshness_flags_only_delays_over_24_hours(spark):
    rows = [
        ("t", at(0), loaded_at)
        for loaded_at in (at(60), at(120), at(DAY), at(DAY) + MICROSECOND)
    ]
    assert_result(
        monitoring.compute_freshness(local_frame(spark, rows, LOADED_SCHEMA)),
        "string date" + " bigint" * 5,
        ("t", SUNDAY, 4, 2 * HOUR, 24 * HOUR + 1, 24 * HOUR + 1, 1),
    )


def test_volume_outliers_use_hour_of_week_baseline(spark):
    weekly_counts = [10, 10, 15, 0, 16, 10, 10]
    df = items(
        spark,
        *[
            (1, "a", at(7 * DAY * week))
            for week, count in enumerate(weekly_counts)
            for _ in range(count)
        ],
    )
    hourly_volumes = monitoring.detect_volume_outliers(df, "changed_at")
    assert (
        hourly_volumes.count() == 6 * 168 + 1
        and monitoring.detect_volume_outliers(items(spark), "changed_at").isEmpty()
    )
    assert_result(
        hourly_volumes.filter("verdict != 'NORMAL'"),
        f"{TIMESTAMP_TYPE} bigint double double string",
        (at(21 * DAY), 0, 10.0, 0.0, "LOW"),
        (at(28 * DAY), 16, 10.0, 0.0, "HIGH"),
    )


def test_reports_status_gaps_sla_breaches_and_header_mismatches(spark):
    rows = [
        (1, 1, None, "NEW", at(0), at(0), "a", at(0)),
        (2, 1, "junk", "NEW", at(0), at(9), "a", None),
        (3, 1, "PACKED", "SENT", at(DAY), at(DAY), "b", at(DAY) - MICROSECOND),
        (4, 2, "LOST", "NEW", at(5), at(5), "c", None),
    ]
    events = local_frame(spark, rows, EVENT_SCHEMA)
    assert_result(
        status_events.find_status_gaps(events),
        f"bigint bigint {TIMESTAMP_TYPE} string string bigint",
        (3, 1, at(DAY), "PACKED", "NEW", 1),
        (4, 2, at(5), "LOST", None, None),
    )
    assert_result(
        status_events.summarize_sla(events),
        "date string bigint bigint bigint double double",
        (date(2025, 3, 3), "NEW", 2, 1, 0, None, None),
        (MONDAY, "SENT", 1, 1, 1, 86_400.0, 86_400.0),
    )
    headers = [
        (1, "SENT", at(0)),
        (1, "NEW", at(1)),
        (2, "SENT", at(5)),
        (3, "NEW", at(0)),
    ]
    orders = local_frame(
        spark, headers, f"order_id long, status string, updated_at {TIMESTAMP_TYPE}"
    )
    assert_result(
        status_events.find_header_mismatches(orders, events),
        f"bigint string {TIMESTAMP_TYPE} string {TIMESTAMP_TYPE} string",
        (*headers[1], "SENT", at(DAY), "HEADER_BEHIND"),
        (*headers[2], "NEW", at(5), "EVENTS_BEHIND"),
        (*headers[3], None, None, "NO_EVENTS"),
    )


def test_change_feed_includes_changes_to_and_from_null(spark):
    df = items(
        spark,
        (1, "a", at(1)),
        (1, "a", at(2)),
        (1, None, at(3)),
        (1, "", at(4)),
        (2, "only", at(1)),
    )
    assert_result(
        versions.build_change_feed(df, ["id"], "changed_at", ["label"]),
        f"bigint {TIMESTAMP_TYPE} string {TIMESTAMP_TYPE} string string",
        (1, at(3), "label", at(2), "a", None),
        (1, at(4), "label", at(3), None, ""),
    )


def test_as_of_query_excludes_rows_loaded_later(spark):
    rows = [
        (1, "old", at(1), run_timestamp(1)),
        (1, "new", at(2), run_timestamp(2)),
        (2, "late", at(1), run_timestamp(2)),
    ]
    as_of_times = [run_timestamp(1) - MICROSECOND, run_timestamp(1), run_timestamp(2)]
    assert_result(
        versions.get_versions_as_of(
            local_frame(spark, rows, VERSIONS.target_schema),
            ["id"],
            "changed_at",
            as_of_times,
        ),
        f"{TIMESTAMP_TYPE} bigint string {TIMESTAMP_TYPE} {TIMESTAMP_TYPE} boolean",
        (run_timestamp(1), *rows[0], True),
        (run_timestamp(2), *rows[1], False),
        (run_timestamp(2), *rows[2], False),
    )


def test_schema_drift_resolves_type_aliases_and_skips_unmatched_tables(spark):
    columns = [
        ("source", "t", "same", "int4", None, "NO"),
        ("target", "t", "same", "INTEGER", None, "NO"),
        ("source", "t", "name", "varchar", 9, "NO"),
        ("target", "t", "name", "varchar", 8, "YES"),
        ("source", "t", "Case", "date", None, "NO"),
        ("target", "t", "case", "date", None, "NO"),
        ("target", "t", "dw_run_timestamp", "timestamp", None, "NO"),
        ("source", "alone", "x", "date", None, "NO"),
    ]
    rows = [
        (side, "s", table, name, 1, *type_info, None, None, nullable)
        for side, table, name, *type_info, nullable in columns
    ]
    assert_result(
        validation.detect_schema_drift(
            local_frame(spark, rows, validation.LIVE_COLUMNS_SCHEMA)
        ).drop("table_schema"),
        " ".join(["string"] * 5),
        ("t", "name", "TYPE", "varchar", "varchar"),
        ("t", "name", "NULLABILITY", "varchar", "varchar"),
        ("t", "Case", "ONLY_SOURCE", "date", None),
        ("t", "case", "ONLY_TARGET", None, "date"),
    )


def test_finds_table_declaration_errors(spark):
    invalid_spec = replace(
        VERSIONS, primary_keys=("ID",), marking_column="at"
    ).with_column(ColumnSpec("id", "INT"))
    catalog = [
        replace(ITEMS, primary_keys=()),
        invalid_spec.with_column(ColumnSpec("dw_run_timestamp", "TIMESTAMP")),
    ]
    state = cursors.build_state_df(
        spark, [cursors.StateRow.of(spec, None, None) for spec in (ITEMS, VERSIONS)]
    )
    expected_errors = [
        "MARKER_UNDECLARED",
        "KEY_UNDECLARED",
        "REPEATED_COLUMN",
        "STAMP_DECLARED",
        "MARKER_CHANGED",
    ]
    assert_result(
        validation.find_declaration_errors(specs_to_frame(spark, catalog), state).drop(
            "schema_name"
        ),
        "string string",
        ("items", "MARKER_NULLABLE"),
        ("items", "NO_KEY"),
        *[("versions", error) for error in expected_errors],
    )


def test_backlog_uses_bulk_mode_above_200_000_rows_and_counts_empty_tables(spark):
    volumes = [("s", 0), ("s", 1), ("s", 200_000), ("s", 200_001), ("idle", 0)]
    classified = backlog.with_load_mode(
        local_frame(spark, volumes, "schema_name string, egress_volume long")
    )
    assert [row.load_mode for row in classified.collect()] == [
        "SKIP",
        "INCREMENTAL",
        "INCREMENTAL",
        "BULK",
        "SKIP",
    ]
    summary = backlog.summarize_modes(classified)
    assert_result(
        summary,
        "string" + " bigint" * 5,
        ("s", 4, 1, 2, 1, 400_002),
        ("idle", 1, 1, 0, 0, 0),
    )
    row_counts = backlog.count_rows(
        [ITEMS, VERSIONS], rows=lambda spec: spark.range(3 * (spec == ITEMS))
    )
    assert_result(
        row_counts,
        "string string bigint",
        ("shop", "items", 3),
        ("shop", "versions", 0),
    )


def test_derives_state_and_looks_up_cursors(spark):
    df = local_frame(
        spark,
        [(1, "a", at(9), run_timestamp(1)), (2, "b", at(1), run_timestamp(2))],
        ITEMS.target_schema,
    )
    items_state = cursors.derive_state_row(df, ITEMS)
    assert_result(
        items_state,
        f"string string string string {TIMESTAMP_TYPE} {TIMESTAMP_TYPE}",
        cursors.StateRow.of(ITEMS, at(9), run_timestamp(2)),
    )
    assert cursors.derive_state_row(
        with_run_timestamp(items(spark), run_timestamp(1)), ITEMS
    ).isEmpty()
    state = items_state.union(
        cursors.build_state_df(
            spark, [cursors.StateRow.of(VERSIONS, None, run_timestamp(1))]
        )
    )
    tables = local_frame(
        spark,
        [ITEMS.id, VERSIONS.id, ("depot", "items")],
        "schema_name string, table_name string",
    )
    assert_result(
        cursors.lookup_cursors(tables, state),
        f"string string boolean {TIMESTAMP_TYPE}",
        ("shop", "items", True, at(9)),
        ("shop", "versions", False, None),
        ("depot", "items", False, None),
    )


def test_batches_are_ordered_by_marker_then_primary_key(spark):
    df = items(spark, (1, "a", at(9)), (3, "b", at(1)), (2, "c", at(1)))
    result = with_batch_numbers(df, ITEMS, batch_size=2).select(
        "id", "row_position", "batch_number"
    )
    assert_result(result, "bigint bigint bigint", (2, 1, 1), (3, 2, 1), (1, 3, 2))
