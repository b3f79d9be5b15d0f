"""Replay captured responses through the CRM client to recover or inspect past pulls without calling the API.

``calls`` holds the captured token, submission and polling calls for one object: ``response_id``, ``pull_id``,
``request_url``, ``http_status`` and ``body``. The n-th time a pull makes a request, it gets the n-th
response captured for that request. Wait times are recorded without sleeping.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.errors import ServiceError
from tideline.operators.skew import SkewAwareLookup
from tideline.session import register_pickle_by_value
from tideline.sources.crm_client import (
    API_PATH,
    JOBS_PATH,
    TOKEN_PATH,
    CrmClient,
    CrmService,
)
from tideline.sources.crm_pages import FIRST_PAGE_PATH
from tideline.sources.crm_pulls import (
    PULL_SCHEMA,
    PullResults,
    to_record_batches,
    run_pull,
)
from tideline.storage import materialize

CAPTURED_TOKEN_URL = "/oauth2/token"

_BASE_URL = "captured://crm"


def replay_queries(calls: DataFrame, responses: DataFrame, soql: str) -> PullResults:
    """Replay paginated pulls, each from the ``responses`` whose ``query_id`` matches its ``pull_id``."""
    pages = responses.withColumnRenamed("query_id", "pull_id")
    return _replay_pulls(calls, pages, soql, bulk=False)


def replay_exports(calls: DataFrame, responses: DataFrame, soql: str) -> PullResults:
    """Replay bulk pulls, each from the export ``responses`` of the jobs it submitted."""
    submissions = calls.filter(f"request_url = '{JOBS_PATH}' AND http_status = 200")
    jobs = (
        submissions.selectExpr("pull_id", "from_json(body, 'id string').id AS job_id")
        .dropna()
        .distinct()
    )
    url_expr = f"concat('{JOBS_PATH}/', job_id, '/results', IF(file_number = 0, '', '/?locator=' || file_number))"
    files = (
        SkewAwareLookup.stored(jobs, ["job_id"])
        .join(responses)
        .selectExpr("*", f"{url_expr} AS request_url")
    )
    return _replay_pulls(calls, files, soql, bulk=True)


class ReplayTransport:
    """Transport that returns one pull's captured responses unchanged.

    It reads lazily up to the next matching response and buffers any that it skips. Responses were
    captured in request order, so the buffer stays small regardless of the pull's length.
    """

    def __init__(self, responses: Iterator[dict]):
        self._unread = responses
        self._passed = defaultdict(deque)

    def __call__(self, request: Request) -> tuple[int | None, str | None]:
        url = _captured_url(request.full_url.removeprefix(_BASE_URL))
        while not self._passed[url]:
            response = next(self._unread, None)
            if response is None:
                raise ServiceError(f"no usable answer to {url} was captured")
            self._passed[response["request_url"]].append(
                (response["http_status"], response["body"])
            )
        return self._passed[url].popleft()


def _replay_pulls(
    calls: DataFrame, data_responses: DataFrame, soql: str, bulk: bool
) -> PullResults:
    columns = ["pull_id", "response_id", "request_url", "http_status", "body"]
    responses = calls.selectExpr(*columns, "false AS is_data").union(
        data_responses.selectExpr(*columns, "true")
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        unique_rows = (
            next(group)
            for _, group in groupby(
                rows, itemgetter("pull_id", "is_data", "response_id")
            )
        )
        for pull_id, pull_rows in groupby(unique_rows, itemgetter("pull_id")):
            first_row = next(pull_rows)
            if not first_row["is_data"]:
                yield from run_pull(
                    _client(ReplayTransport(chain([first_row], pull_rows))),
                    pull_id,
                    soql,
                    bulk,
                )

    register_pickle_by_value()
    sorted_responses = responses.repartition("pull_id").sortWithinPartitions(
        "pull_id", "is_data", "response_id"
    )
    return PullResults(
        materialize(
            sorted_responses.mapInArrow(
                lambda batches: to_record_batches(replay_partition(batches)),
                PULL_SCHEMA,
            )
        ),
        bulk,
    )


def _client(transport: ReplayTransport) -> CrmClient:
    """Build a client with no credentials, deadline or retry limit, so the captured responses determine when it stops."""
    retry_options = {
        "job_deadline_seconds": math.inf,
        "max_attempts": sys.maxsize,
        "insistent": True,
    }
    return CrmClient(
        CrmService(
            _BASE_URL,
            "",
            "",
            **retry_options,
            transport=transport,
            sleep=lambda seconds: None,
        )
    )


def _captured_url(path: str) -> str:
    """Normalize a path to its captured form: no common prefix on fixed endpoints, no query string on the first page."""
    if path == TOKEN_PATH:
        return CAPTURED_TOKEN_URL
    if path.startswith(f"{API_PATH}{FIRST_PAGE_PATH}?q="):
        return FIRST_PAGE_PATH
    return (
        path.removeprefix(API_PATH)
        if path.startswith(f"{API_PATH}{JOBS_PATH}")
        else path
    )
