"""Per-task CRM REST API client with OAuth authentication, rate limiting and retries."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.parse import urlencode

from tideline.errors import ServiceError
from tideline.functions.csv_text import count_records
from tideline.functions.json_text import JsonNumber, as_integer, parse_object
from tideline.sources.crm_exports import JOB_COMPLETE, NO_MORE_FILES, THROTTLED
from tideline.sources.crm_pages import FIRST_PAGE_PATH

# API endpoints and the terminal job states that produce no files.
TOKEN_PATH = "/services/oauth2/token"
API_PATH = "/services/data/v60.0"
JOBS_PATH = "/jobs/query"
FAILED_JOB_STATES = ("Failed", "Aborted")

UNAUTHORIZED = 401
TIMEOUT_SECONDS = 300

# Sends a request and returns the response status and body.
Transport = Callable[[urllib.request.Request], tuple[int | None, str | None]]


def http_transport(request: urllib.request.Request) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class CrmService:
    """CRM connection settings. The default rate limit is 120 calls followed by a 70-second pause.

    With ``insistent`` set, the client retries rejected requests unchanged instead of failing or refreshing its token.
    """

    base_url: str
    client_id: str = field(repr=False)
    client_secret: str = field(repr=False)
    grant_type: str = "client_credentials"
    calls_per_window: int = 120
    window_seconds: float = 70
    poll_seconds: float = 30
    job_deadline_seconds: float = 6 * 3600
    max_attempts: int = 6
    max_connections: int = 8
    insistent: bool = False
    transport: Transport = field(default=http_transport, repr=False)
    sleep: Callable[[float], None] = field(default=time.sleep, repr=False)


class ApiResponse(NamedTuple):
    status: int
    body: str | None
    fields: dict


# Name and type of the field required in a valid JSON response. None means a file download is expected.
ExpectedField = tuple[str, type] | None


class CrmClient:
    """CRM API client. The rate limit is split evenly across ``sharers`` concurrent clients.

    ``received`` counts the records fetched, and ``waited`` the seconds spent throttled or waiting for jobs.
    """

    def __init__(self, service: CrmService, sharers: int = 1):
        self.received, self.waited = 0, 0.0
        self._service = service
        self._budget = max(service.calls_per_window // sharers, 1)
        self._calls = 0
        self._token: str | None = None

    def get_list(self, path: str, field_name: str) -> list:
        return self._call(f"{API_PATH}{path}", (field_name, list)).fields[field_name]

    def count(self, soql: str) -> int:
        return int(
            self._call(_first_page_path(soql), ("totalSize", JsonNumber)).fields[
                "totalSize"
            ]
        )

    def pages(self, soql: str) -> Iterator[tuple[str, str]]:
        """Yield the URL and body of each query page, including deleted records. Raise if the result is incomplete."""
        page_url = FIRST_PAGE_PATH
        path = _first_page_path(soql)
        seen_urls = set()
        expected_total = None
        while True:
            _, body, page = self._call(path, ("records", list))
            expected_total = (
                self._owed(page.get("totalSize"))
                if expected_total is None
                else expected_total
            )
            self.received += len(page["records"])
            yield page_url, body
            if page.get("done") is True:
                return self._settle(expected_total)
            seen_urls.add(page_url)
            page_url = path = page.get("nextRecordsUrl")
            # Only follow paths: anything else could leak the token to another host.
            if (
                not isinstance(path, str)
                or not path.startswith("/")
                or page_url in seen_urls
            ):
                raise ServiceError(f"paging broke off after {len(seen_urls)} pages")

    def export(self, soql: str) -> Iterator[tuple[str, int, int, str]]:
        """Run a bulk export and yield job id, file number, status and body, including the end-of-results response.

        The API uses the same status for the end of the results and for a rejected request, so this
        raises if the results end before the reported record count is reached.
        """
        job_id = self._call(
            f"{API_PATH}{JOBS_PATH}", ("id", str), {"operation": "query", "query": soql}
        ).fields["id"]
        expected_total = self._owed(
            self._await_job(job_id).get("numberRecordsProcessed")
        )
        for file_number in count():
            path = f"{API_PATH}{JOBS_PATH}/{job_id}/results" + (
                f"/?locator={file_number}" if file_number else ""
            )
            status, body, _ = self._call(path, None)
            yield job_id, file_number, status, body
            if status == NO_MORE_FILES:
                return self._settle(expected_total)
            self.received += count_records(body)

    def _owed(self, reported_count: object) -> int:
        return self.received + (as_integer(reported_count) or 0)

    def _settle(self, expected_total: int) -> None:
        if self.received < expected_total:
            raise ServiceError(
                f"{expected_total - self.received} announced records did not arrive"
            )

    def _await_job(self, job_id: str) -> dict:
        for poll_count in count():
            job = self._call(f"{API_PATH}{JOBS_PATH}/{job_id}", ("state", str)).fields
            if job["state"] == JOB_COMPLETE:
                return job
            elapsed = poll_count * self._service.poll_seconds
            if (
                job["state"] in FAILED_JOB_STATES
                or elapsed >= self._service.job_deadline_seconds
            ):
                raise ServiceError(
                    f"export job {job_id} is {job['state']} after {elapsed:.0f} s"
                )
            self._wait(self._service.poll_seconds)

    def _call(
        self, path: str, expected: ExpectedField, payload: dict | None = None
    ) -> ApiResponse:
        def prepare_request() -> urllib.request.Request:
            body = payload and json.dumps(payload).encode()
            request = urllib.request.Request(
                self._service.base_url + path,
                body,
                {"Content-Type": "application/json"},
            )
            request.add_unredirected_header(
                "Authorization", f"Bearer {self._current_token()}"
            )
            if self._calls and self._calls % self._budget == 0:
                self._service.sleep(self._service.window_seconds)
            self._calls += 1
            return request

        return self._with_retries(path, prepare_request, expected)

    def _current_token(self) -> str:
        if self._token is None:
            service = self._service
            form = {
                "grant_type": service.grant_type,
                "client_id": service.client_id,
                "client_secret": service.client_secret,
            }
            request = urllib.request.Request(
                service.base_url + TOKEN_PATH, urlencode(form).encode()
            )
            self._token = self._with_retries(
                TOKEN_PATH, lambda: request, ("access_token", str)
            ).fields["access_token"]
        return self._token

    def _with_retries(
        self,
        path: str,
        request: Callable[[], urllib.request.Request],
        expected: ExpectedField,
    ) -> ApiResponse:
        """Send with retries: wait if throttled, refresh expired tokens, and back off on outages or truncated bodies."""
        service = self._service
        for attempt in range(service.max_attempts):
            status, body = self._send(request())
            if response := _parse_response(status, body, expected):
                return response
            if status == THROTTLED:
                self._wait(service.window_seconds)
            elif service.insistent or status in (None, 200) or status >= 500:
                service.sleep(min(2**attempt, service.window_seconds))
            elif status == UNAUTHORIZED and self._token:
                self._token = None
            else:
                break
        raise ServiceError(
            f"{path.partition('?')[0]} failed with status {status} on attempt {attempt + 1}"
        )

    def _send(self, request: urllib.request.Request) -> tuple[int | None, str | None]:
        try:
            return self._service.transport(request)
        except (OSError, HTTPException):
            return None, None

    def _wait(self, seconds: float) -> None:
        self._service.sleep(seconds)
        self.waited += seconds


def _first_page_path(soql: str) -> str:
    return f"{API_PATH}{FIRST_PAGE_PATH}?{urlencode({'q': soql})}"


def _parse_response(
    status: int | None, body: str | None, expected: ExpectedField
) -> ApiResponse | None:
    if expected is None:
        return (
            ApiResponse(status, body, {})
            if status == NO_MORE_FILES or (status == 200 and body is not None)
            else None
        )
    fields = (status == 200 and parse_object(body)) or {}
    return (
        ApiResponse(status, body, fields)
        if type(fields.get(expected[0])) is expected[1]
        else None
    )
