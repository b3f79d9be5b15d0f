"""Tests for decoding captured CRM responses. All bodies are synthetic, and many are intentionally malformed."""

import json
from pathlib import Path

from tests.support import (
    CONTACTS,
    at,
    row_multiset,
    column,
    get_physical_plan,
    run_timestamp,
)
from tideline.functions.columns import local_frame
from tideline.loads.records import load_records, load_with_event_log, replay_quarantine
from tideline.operators.records import get_active_objects
from tideline.sources import crm_exports, crm_pages

FIRST_PAGE = crm_pages.FIRST_PAGE_PATH


def query_responses(spark, *calls):
    rows = [
        (response_id, query_id, url, at(0), status, body)
        for response_id, (query_id, url, status, body) in enumerate(calls)
    ]
    return local_frame(spark, rows + rows[:2], crm_pages.RESPONSE_SCHEMA)


def make_page_body(*ids, **fields):
    return json.dumps({"records": [{"Id": record_id} for record_id in ids], **fields})


def make_contact_records(spark, *records):
    schema = "response_id bigint, record_position int, " + ", ".join(
        f"{name} string" for name in CONTACTS.column_names
    )
    return local_frame(
        spark,
        [(1, position, *record) for position, record in enumerate(records, start=1)],
        schema,
    )


def test_read_pages_uses_latest_valid_response(spark):
    malformed_bodies = [
        make_page_body("cut")[:-1],
        make_page_body("trail") + " x",
        "[" + make_page_body("list") + "]",
        '{"records": {}}',
        "{}",
        "",
        None,
    ]
    malformed_bodies += [
        '{"records":[{"Id": {oops]}]}',
        '{"records":[{"Id":"x"}]},"z":1',
        '{"records":[{"Id":NaN}]}',
    ]
    calls = [
        (1, FIRST_PAGE, 200, body)
        for body in [
            make_page_body("old"),
            make_page_body("new"),
            *malformed_bodies,
            "{'records': []}",
        ]
    ]
    responses_df = query_responses(
        spark,
        *calls,
        (1, FIRST_PAGE, 429, make_page_body("throttled")),
        (1, FIRST_PAGE, None, make_page_body("lost")),
    )
    assert row_multiset(
        crm_pages.explode_page_records(crm_pages.read_pages(responses_df, ["Id"]))
    ) == row_multiset([(1, 1, "new")])


def test_preserves_field_text_and_positions_of_non_object_elements(spark):
    objects = r"""{"a": 12345678901234567.89, "b": true}, {"a" : 1.50E+2 , "A": "other", "b": null},
                  {"a": "say \"a\": 1.0, é", "b": ""}, {"a": {"z":[1],"y":2}, "b": -0}"""
    values = [
        ("12345678901234567.89", "true"),
        ("1.50E+2", None),
        ('say "a": 1.0, é', ""),
        ('{"z":[1],"y":2}', "-0"),
    ]
    non_objects = r'7, null, "{\"a\": 1}", [{"a": 1}]'
    bodies = [
        '{"records": [%s]}' % objects,
        '{"records": [%s, %s]}' % (non_objects, objects),
    ]
    responses_df = query_responses(
        spark,
        *[(query_id, FIRST_PAGE, 200, body) for query_id, body in enumerate(bodies)],
    )
    expected = [(0, position, *value) for position, value in enumerate(values, start=1)]
    expected += [
        (1, position, *value)
        for position, value in enumerate([(None, None)] * 4 + values, start=1)
    ]
    assert row_multiset(
        crm_pages.explode_page_records(crm_pages.read_pages(responses_df, ["a", "b"]))
    ) == row_multiset(expected)


def test_nested_values_are_preserved_verbatim(spark):
    values = [
        '{ "a": 1.50, "z": ["]}\\"", {"a": []}] }',
        "[]",
        '["\\u00e9",\n1e3]',
        "[" * 20 + "]" * 20,
    ]
    values += ['{"a" : [ ' * depth + "1.50" + " ] }" * depth for depth in (10, 200)]
    body = '{"records": [%s]}' % ", ".join(
        '{"a": %s, "b": 2.50}' % value for value in values
    )
    records_df = crm_pages.explode_page_records(
        crm_pages.read_pages(
            query_responses(spark, (1, FIRST_PAGE, 200, body)), ["a", "b"]
        )
    )
    assert row_multiset(records_df.select("a", "b")) == row_multiset(
        (value, "2.50") for value in values
    )


def test_only_queries_with_complete_pagination_return_records(spark):
    responses_df = query_responses(
        spark,
        (1, "/2", 200, make_page_body("b", "c", done=True, nextRecordsUrl="/stray")),
        (
            1,
            FIRST_PAGE,
            200,
            make_page_body("a", done=False, nextRecordsUrl="/2", totalSize=3),
        ),
        (1, "/stray", 200, make_page_body("x", nextRecordsUrl="/2")),
        (
            2,
            FIRST_PAGE,
            200,
            make_page_body("y", done="true", nextRecordsUrl=FIRST_PAGE, totalSize="1"),
        ),
        (
            3,
            FIRST_PAGE,
            200,
            make_page_body("z", nextRecordsUrl="/missing", totalSize=1.5),
        ),
        (4, "/2", 200, make_page_body("w", done=True)),
        (5, FIRST_PAGE, 503, "busy"),
    )
    assert row_multiset(crm_pages.audit_pagination(responses_df)) == row_multiset(
        [
            (1, "COMPLETE", 2, 3, 1, 3),
            (2, "LOOP", 1, 1, 0, None),
            (3, "BROKEN", 1, 1, 0, None),
            (4, "BROKEN", 0, 0, 1, None),
            (5, "BROKEN", 0, 0, 0, None),
        ]
    )
    records_df = crm_pages.explode_page_records(
        crm_pages.get_complete_query_pages(responses_df, ["Id"]), ["page_number"]
    )
    assert row_multiset(records_df) == row_multiset(
        [(1, 1, "a"), (2, 1, "b"), (2, 2, "c")]
    )


def test_export_job_is_complete_only_without_missing_or_extra_files(spark, either_join):
    calls = {
        "whole": [(0, 200), (0, 200), (1, 429), (1, 200), (3, 400), (2, 400)],
        "empty": [(0, 400)],
        "hole": [(1, 200), (2, 400)],
        "beyond": [(0, 200), (1, 400), (2, 200)],
        "endless": [(0, 200), (1, None)],
        "failed": [(0, 200), (1, 400)],
    }
    flat_calls = [
        (job_id, "Failed" if job_id == "failed" else "JobComplete", *call)
        for job_id in calls
        for call in calls[job_id]
    ]
    rows = [
        (n, job_id, state, file_number, at(0), status, f'Id\n"{n}\n"\n')
        for n, (job_id, state, file_number, status) in enumerate(flat_calls)
    ]
    responses_df = local_frame(spark, rows + rows[:3], crm_exports.RESPONSE_SCHEMA)
    assert row_multiset(crm_exports.audit_jobs(responses_df)) == row_multiset(
        [
            ("whole", 6, 1, 2, 2, 2, "WHOLE"),
            ("empty", 1, 0, 0, 0, 0, "WHOLE"),
            ("hole", 2, 0, 1, 1, 2, "GAPS"),
            ("beyond", 3, 0, 2, 2, 1, "GAPS"),
            ("endless", 2, 0, 1, 1, None, "NO_END"),
            ("failed", 2, 0, 0, 0, 1, "UNFINISHED"),
        ]
    )
    assert column(crm_exports.get_complete_job_files(responses_df), "response_id") == [
        1,
        3,
    ]


def test_quarantines_invalid_records_once_and_loads_latest_duplicate(spark, warehouse):
    records_df = make_contact_records(
        spark,
        ("a", "1", "2025-03-09T04:30:00+02:00", "false"),
        ("a", "2", "2025-03-09T04:30:00+02:00", "false"),
        ("A", "3", "2025-03-09T02:45:00Z", "true"),
        ("b", "many", "2025-03-10T00:00:00Z", "false"),
        ("c", "4", "yesterday", "false"),
    )
    target = warehouse.target(CONTACTS.in_lower_case())
    for run_number in (1, 2):
        load_records(
            target,
            warehouse.table("quarantine", "contact"),
            records_df,
            CONTACTS,
            run_timestamp(run_number),
        )
    assert row_multiset(
        target.read().select("id", "score", "dw_run_timestamp")
    ) == row_multiset([("a", 2, run_timestamp(1)), ("A", 3, run_timestamp(1))])
    assert target.cursor == at(45)
    quarantined_rows = sorted(warehouse.table("quarantine", "contact").read().collect())
    assert [row.reason for row in quarantined_rows] == [
        "unfit: Score",
        "no instant: LastModifiedDate",
    ]
    assert json.loads(quarantined_rows[0].record)["Score"] == "many"


def test_quarantine_replay_with_relaxed_schema_recovers_records_before_cursor_once(
    spark, warehouse
):
    timestamps_by_id = {
        "a": "2025-03-09T02:45:00Z",
        "too long": "2025-03-09T02:30:00Z",
        "still bad": "never",
    }
    records_df = make_contact_records(
        spark,
        *[
            (record_id, None, timestamp, None)
            for record_id, timestamp in timestamps_by_id.items()
        ],
    )
    target = warehouse.target(CONTACTS.in_lower_case())
    quarantine = warehouse.table("quarantine", "contact")
    load_records(target, quarantine, records_df, CONTACTS, run_timestamp(1))
    for run_number in (2, 3):
        replay_quarantine(
            target,
            quarantine.refreshed(),
            CONTACTS.with_unbounded_text(["Id"]),
            run_timestamp(run_number),
        )
    assert row_multiset(target.read().select("id", "dw_run_timestamp")) == row_multiset(
        [("a", run_timestamp(1)), ("too long", run_timestamp(2))]
    )
    assert target.cursor == at(45)


def test_latest_version_determines_whether_object_is_active(spark):
    records_df = make_contact_records(
        spark,
        ("back", "1", "2025-03-09T03:00:00Z", "false"),
        ("back", "2", "2025-03-09T04:00:00+02:00", "true"),
        ("gone", "3", "2025-03-09T05:00:00+02:00", "false"),
        ("gone", "4", "2025-03-09T03:00:00Z", "true"),
    )
    assert row_multiset(
        get_active_objects(records_df, CONTACTS, ["score"]).select("id", "score")
    ) == row_multiset([("back", 1)])


def test_only_failed_events_have_an_error_object(spark, warehouse, tmp_path):
    bodies = [
        ("good", "Id,LastModifiedDate\na,t"),
        ("bad", "Id,LastModifiedDate\nb,t\n,t"),
        ("empty", "Id"),
    ]
    files_df = local_frame(spark, bodies, "job string, body string")
    load_with_event_log(
        warehouse.table("crm", "contact"),
        str(tmp_path / "log"),
        files_df,
        "job",
        CONTACTS,
        run_timestamp(1),
    )
    events = [
        json.loads(line)
        for path in Path(tmp_path, "log").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert {
        event["partition_id"]: (*event["metrics"].values(), "error" in event)
        for event in events
    } == {
        "good": (1, 0, 1, False),
        "bad": (2, 1, 1, True),
        "empty": (0, 0, 0, False),
    }
    assert column(warehouse.table("crm", "contact").read(), "id") == ["a", "b"]


def test_export_files_avoids_shuffle_without_duplicate_downloads(spark):
    rows = [(n, "job", "JobComplete", n, at(0), 200, "Id") for n in range(3)]
    assert "Exchange" not in get_physical_plan(
        crm_exports.export_files(local_frame(spark, rows, crm_exports.RESPONSE_SCHEMA))
    )
