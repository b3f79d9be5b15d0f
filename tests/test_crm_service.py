"""Tests for the live CRM connector using scripted responses. The URL, credentials and tokens are all fake."""

import json
import re
from functools import partial

import pytest

from tests.scripted_crm import contact_service, scripted_service
from tests.support import CONTACTS, MICROSECOND, at, column, run_timestamp
from tideline import (
    CrmService,
    CrmSource,
    LoadOptions,
    load_table,
    reload_table,
    replicate,
)
from tideline.errors import ServiceError
from tideline.functions.columns import local_frame
from tideline.sources.crm_client import CrmClient

LAST_PAGE_RESPONSE = (200, '{"done": true, "records": []}')
JOB_RESPONSE = (200, '{"id": "j1"}')


class ScriptedTransport:
    """Fake transport that returns the given responses in order and issues a new token for each token request."""

    def __init__(self, *responses, **settings):
        self.answers = list(responses)
        self.requests = []
        self.pauses = []
        self.tokens = 0
        self.service = CrmService(
            "https://crm.invalid",
            "id",
            "hush",
            transport=self,
            sleep=self.pauses.append,
            **settings,
        )
        self.client = CrmClient(self.service)

    def __call__(self, request):
        if request.full_url.endswith("/token"):
            self.tokens += 1
            return 200, json.dumps({"access_token": f"token{self.tokens}"})
        self.requests.append(request)
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


def make_page_response(next_url):
    return 200, json.dumps({"done": False, "nextRecordsUrl": next_url, "records": []})


def in_state(state):
    return 200, json.dumps({"state": state})


def test_pagination_retries_on_throttling_outages_and_expired_token():
    transport = ScriptedTransport(
        make_page_response("/2"),
        (429, ""),
        TimeoutError(),
        (200, '{"done": tr'),
        (401, ""),
        LAST_PAGE_RESPONSE,
    )
    assert [url for url, _ in transport.client.pages("SELECT Id FROM contact")] == [
        "/queryAll",
        "/2",
    ]
    assert transport.pauses == [70, 2, 4]
    assert transport.requests[-1].get_header("Authorization") == "Bearer token2"


def test_rate_limit_is_shared_across_tasks():
    transport = ScriptedTransport(
        *[make_page_response(f"/{page_number}") for page_number in range(6)],
        LAST_PAGE_RESPONSE,
        calls_per_window=12,
    )
    assert len(list(CrmClient(transport.service, sharers=4).pages("q"))) == 7
    assert transport.pauses == [70, 70]


@pytest.mark.parametrize(
    "answers",
    [
        [(403, "")],
        [(503, "")] * 6,
        [make_page_response(None)],
        [make_page_response("/2")] * 2,
        [make_page_response(".elsewhere.invalid/2")],
    ],
    ids=["refused", "down", "no link", "loop", "other host"],
)
def test_failed_query_raises_without_leaking_secrets(answers):
    transport = ScriptedTransport(*answers)
    with pytest.raises(ServiceError) as exc_info:
        list(transport.client.pages("q"))
    assert not transport.answers
    assert not re.search("hush|token1", f"{exc_info.value} {transport.service}")


def test_export_polls_job_and_downloads_all_files():
    transport = ScriptedTransport(
        JOB_RESPONSE,
        in_state("InProgress"),
        in_state("JobComplete"),
        (200, "a"),
        (429, "x"),
        (200, "b"),
        (400, ""),
    )
    assert list(transport.client.export("q")) == [
        ("j1", 0, 200, "a"),
        ("j1", 1, 200, "b"),
        ("j1", 2, 400, ""),
    ]
    assert transport.pauses == [30, 70]
    assert json.loads(transport.requests[0].data) == {
        "operation": "query",
        "query": "q",
    }


@pytest.mark.parametrize("states", [["Failed"], ["InProgress"] * 3])
def test_failed_or_timed_out_job_raises(states):
    with pytest.raises(ServiceError, match=states[-1]):
        list(
            ScriptedTransport(
                JOB_RESPONSE, *map(in_state, states), job_deadline_seconds=60
            ).client.export("q")
        )


@pytest.mark.parametrize(
    "call, answers",
    [
        ("pages", [(200, '{"totalSize": 2, "done": true, "records": [{}]}')]),
        (
            "export",
            [
                JOB_RESPONSE,
                (200, '{"state": "JobComplete", "numberRecordsProcessed": 2}'),
                (200, 'a\n"\n"'),
                (400, ""),
            ],
        ),
    ],
)
def test_raises_when_fewer_records_arrive_than_reported(call, answers):
    with pytest.raises(ServiceError, match="1 announced records did not arrive"):
        list(getattr(ScriptedTransport(*answers).client, call)("q"))


def make_crm_source(spark, transport=contact_service, records_per_query=8) -> CrmSource:
    return CrmSource(
        spark,
        scripted_service(transport),
        now=at(20),
        records_per_query=records_per_query,
    )


@pytest.mark.parametrize("bulk", [False, True])
def test_tasks_fetch_each_record_in_range_once(spark, bulk):
    records_df = make_crm_source(spark).read_after(
        CONTACTS, at(4) + MICROSECOND, bulk, until=at(37)
    )
    assert column(records_df, "Id") == [f"c{minute:02}" for minute in range(5, 38)]
    assert max(column(records_df.groupBy("response_id").count(), "count")) <= 8


def test_scan_includes_records_modified_after_run_time(spark):
    assert column(make_crm_source(spark).scan(CONTACTS), "Id") == [
        f"c{minute:02}" for minute in range(40)
    ]


def test_replicate_loads_incrementally_from_crm_source(spark, warehouse):
    reports = [
        replicate(
            [CONTACTS], make_crm_source(spark), warehouse, run_timestamp(run_number)
        )
        for run_number in (1, 2)
    ]
    assert [column(report_df, "rows_written") for report_df in reports] == [[40], [0]]


@pytest.mark.parametrize(
    "load",
    [
        load_table,
        partial(load_table, options=LoadOptions(bulk_threshold=0)),
        reload_table,
    ],
    ids=["pages", "export", "reload"],
)
def test_incomplete_extract_leaves_rows_and_cursor_unchanged(spark, warehouse, load):
    initial_df = local_frame(
        spark, [("c00", None, f"{at(0).isoformat()}Z", None)], CONTACTS.source_schema
    )
    load_table(warehouse.target(CONTACTS), initial_df, run_timestamp(1))
    table_before = warehouse.target(CONTACTS).table
    with pytest.raises(ServiceError, match="incomplete"):
        load(
            warehouse.target(CONTACTS),
            make_crm_source(spark, partial(contact_service, sent=10), 100),
            run_timestamp(2),
        )
    assert warehouse.target(CONTACTS).table == table_before


def test_range_that_shrinks_after_count_is_recounted_and_refetched(spark, monkeypatch):
    stale_counts = iter([41])
    original_count = CrmClient.count
    source = make_crm_source(spark, records_per_query=100)
    monkeypatch.setattr(
        source._client,
        "count",
        lambda soql: next(stale_counts, None) or original_count(source._client, soql),
    )
    assert source.read_after(CONTACTS, at(-1), bulk=True).count() == 40
