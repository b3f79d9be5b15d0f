"""Tests for replaying captured responses through the live client. All calls and tokens are synthetic."""

import json
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import at, row_multiset, connect_duckdb
from tideline.functions.columns import local_frame
from tideline.jobs.crm import crm_live_extract
from tideline.jobs.sql import with_shared_ctes
from tideline.sources import crm_exports, crm_pages
from tideline.sources.crm_replay import replay_exports, replay_queries

TOKEN_RESPONSE = ("/oauth2/token", 200, '{"access_token": "made-up"}')
FIRST_PAGE = crm_pages.FIRST_PAGE_PATH


def control_calls(spark, calls_by_pull: dict):
    rows = [
        (response_id, *call)
        for response_id, call in enumerate(
            (pull_id, *call)
            for pull_id in calls_by_pull
            for call in calls_by_pull[pull_id]
        )
    ]
    schema = "response_id long, pull_id long, request_url string, http_status int, body string"
    return local_frame(spark, rows[::-1] * 2, schema)


def make_page_body(*ids, **fields):
    return json.dumps({"records": [{"Id": record_id} for record_id in ids], **fields})


def test_replay_waits_on_throttling_and_returns_no_records_for_failed_pulls(spark):
    calls = {
        1: [(TOKEN_RESPONSE[0], 429, ""), TOKEN_RESPONSE],
        2: [TOKEN_RESPONSE],
        3: [TOKEN_RESPONSE],
        4: [(TOKEN_RESPONSE[0], 200, '{"access_token": 5}')],
    }
    pages = [
        (1, "/2", 200, make_page_body("b", done=True)),
        *[
            (1, FIRST_PAGE, status, "no")
            for status in (429, 401, 403, None, 200, 500, 429)
        ],
        (1, FIRST_PAGE, 200, make_page_body("a", nextRecordsUrl="/2", totalSize=2)),
        (1, FIRST_PAGE, 200, make_page_body("later", done=True)),
        (2, FIRST_PAGE, 200, make_page_body("short", done=True, totalSize=2)),
        (3, FIRST_PAGE, 200, make_page_body("loop", nextRecordsUrl=FIRST_PAGE)),
        *[
            (pull_id, FIRST_PAGE, 200, make_page_body("unasked", done=True))
            for pull_id in (4, 5)
        ],
    ]
    rows = [
        (response_id, pull_id, url, at(0), *response)
        for response_id, (pull_id, url, *response) in enumerate(pages)
    ]
    pulls = replay_queries(
        control_calls(spark, calls),
        local_frame(spark, rows * 2, crm_pages.RESPONSE_SCHEMA),
        "q",
    )
    assert row_multiset(pulls.records(["Id"])) == row_multiset(
        [(1, 210, 1, 1, "a"), (1, 210, 2, 1, "b")]
    )
    assert dict(pulls.outcomes().select("pull_id", "failure").collect()) == {
        1: None,
        2: "1 announced records did not arrive",
        3: "paging broke off after 1 pages",
        4: "no usable answer to /oauth2/token was captured",
    }


def test_export_replay_polls_until_complete_and_discards_error_bodies(spark):
    def make_job_calls(job_id, *states, **fields):
        polls = [
            (f"/jobs/query/{job_id}", 200, json.dumps({"state": state, **fields}))
            for state in states
        ]
        return [
            TOKEN_RESPONSE,
            ("/jobs/query", 200, json.dumps({"id": job_id})),
            *polls,
        ]

    calls = {
        1: make_job_calls("good", "InProgress", "InProgress", "JobComplete")
        + make_job_calls("second", "JobComplete"),
        2: make_job_calls("short", "JobComplete", numberRecordsProcessed=3),
        3: make_job_calls("revived", "Failed", "JobComplete"),
    }
    files = [
        (0, 200, "Id\na"),
        (1, 429, "slow down"),
        (1, 200, None),
        (1, 200, "Id\nb"),
        (2, 400, "end"),
    ]
    rows = [
        (job_id, "Aborted", n, at(0), *response)
        for job_id in ("second", "good", "short", "revived")
        for n, *response in files
    ]
    responses_df = local_frame(
        spark,
        [(response_id, *row) for response_id, row in enumerate(rows)],
        crm_exports.RESPONSE_SCHEMA,
    )
    pulls = replay_exports(control_calls(spark, calls), responses_df, "q")
    assert row_multiset(pulls.records(["Id"])) == row_multiset(
        [(1, 130, 1, 1, "a"), (1, 130, 2, 1, "b")]
    )
    assert row_multiset(pulls.files()) == row_multiset(
        [("good", 0, "Id\na"), ("good", 1, "Id\nb")]
    )


def reference_replay(data_dir: Path, record_counts: dict) -> dict:
    """Replay responses sequentially and return the total wait time and response IDs of each successful pull."""
    responses = defaultdict(list)
    successful_pulls = {}
    request_keys_by_table = {
        "crm_control_calls": ("table_name", "pull_id", "request_url"),
        "crm_query_pages": ("query_id", "request_url"),
        "crm_export_files": ("job_id", "file_number"),
    }
    for table, key_columns in request_keys_by_table.items():
        rows_by_id = {
            row["response_id"]: row
            for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
        }
        for _, row in sorted(rows_by_id.items()):
            responses[tuple(row[name] for name in key_columns)].append(row)

    def request(key: tuple, required_field: str | None) -> dict:
        for row in responses[key]:
            wait_seconds.append(70 * (row["http_status"] == 429))
            if not required_field and (
                row["http_status"] == 400
                or (row["http_status"] == 200 and row["body"] is not None)
            ):
                return row
            with suppress(ValueError, TypeError):
                if (
                    required_field
                    and row["http_status"] == 200
                    and required_field in (payload := json.loads(row["body"]))
                ):
                    return payload | row
        raise LookupError(key)

    for table_name, pull_id in {key[:2] for key in responses if len(key) == 3}:
        wait_seconds, parts = [], []
        with suppress(LookupError):
            request((table_name, pull_id, TOKEN_RESPONSE[0]), "access_token")
            if table_name == "account":
                parts.append(request((pull_id, FIRST_PAGE), "records"))
                while not parts[-1]["done"]:
                    responses[pull_id, parts[-1]["request_url"]] = []
                    parts.append(
                        request((pull_id, parts[-1]["nextRecordsUrl"]), "records")
                    )
                reported_count = parts[0].get("totalSize")
            else:
                job_id = request((table_name, pull_id, "/jobs/query"), "id")["id"]
                poll_key = table_name, pull_id, f"/jobs/query/{job_id}"
                responses[poll_key] = iter(responses[poll_key])
                while (poll := request(poll_key, "state"))["state"] != "JobComplete":
                    wait_seconds.append(
                        {"InProgress": 30, "UploadComplete": 30}[poll["state"]]
                    )
                while (file := request((job_id, len(parts)), None))[
                    "http_status"
                ] == 200:
                    parts.append(file)
                reported_count = poll.get("numberRecordsProcessed")
            if sum(
                record_counts.get((table_name, part["response_id"]), 0)
                for part in parts
            ) >= (reported_count or 0):
                successful_pulls[table_name, pull_id] = sum(wait_seconds), [
                    part["response_id"] for part in parts
                ]
    return successful_pulls


def test_extract_matches_reference_replay_and_lands_files(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    query = with_shared_ctes(
        """SELECT table_name, response_id, record_position, if(table_name = 'account', modified_at, created_at) AS t,
                  v['Id'], t > start
           FROM crm_records JOIN starting_cursors USING (table_name) WHERE schema_name = 'crm'"""
    )
    with connect_duckdb(data_dir) as connection:
        # Replay uses the first complete response to each request, so decode all responses, not just the latest.
        records = connection.sql(
            query.replace("request_url ORDER BY response_id DESC", "response_id")
        ).fetchall()
    pulls = reference_replay(data_dir, Counter(row[:2] for row in records))
    expected = [
        (table_name, pull_id, part_number, position, marker, wait_seconds, record_id)
        for (table_name, pull_id), (wait_seconds, response_ids) in pulls.items()
        for part_number, response_id in enumerate(response_ids, start=1)
        for *response_key, position, marker, record_id, is_pending in records
        if is_pending and response_key == [table_name, response_id]
    ]
    result_df = crm_live_extract(spark, str(data_dir), export_root=str(tmp_path))
    assert expected and row_multiset(
        result_df.select(result_df.columns[:7])
    ) == row_multiset(expected)
    landed_files = list(tmp_path.glob("2025/05/01/opportunity/*/opportunity_*.csv"))
    assert len(landed_files) == sum(
        len(response_ids)
        for (table_name, _), (_, response_ids) in pulls.items()
        if table_name == "opportunity"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/failed_pulls/*").filter("failure != ''").count()
        > 0
    )
