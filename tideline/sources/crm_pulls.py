"""Run CRM pulls and read their results. A pull is one paginated query or one bulk export.

Each pull produces one row per page or file, numbered from 1, and a final status row with a null
``part_number``. Response bodies from failed pulls are also stored, but never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tideline.catalog import TableSpec
from tideline.errors import ServiceError
from tideline.operators.skew import SkewAwareLookup
from tideline.sources.crm_client import CrmClient
from tideline.sources.crm_exports import NO_MORE_FILES
from tideline.sources.crm_pages import decode_pages, explode_page_records
from tideline.sources.csv_files import parse_csv_records

BATCH_CHARACTERS = 1 << 22

_PULL_ARROW_SCHEMA = pa.schema(
    {
        "pull_id": pa.int64(),
        "part_number": pa.int32(),
        "job_id": pa.string(),
        "body": pa.string(),
        "received": pa.int64(),
        "waited_seconds": pa.int64(),
        "failure": pa.string(),
    }
)
PULL_SCHEMA = from_arrow_schema(_PULL_ARROW_SCHEMA)


@dataclass(frozen=True)
class PullResults:
    """Materialized results of a set of pulls, either all ``bulk`` exports or all paginated queries."""

    stored: DataFrame
    bulk: bool

    def outcomes(self) -> DataFrame:
        """Return each pull's ``received`` record count, ``waited_seconds`` and ``failure`` reason, if any."""
        return self.stored.where("part_number IS NULL").select(
            "pull_id", "received", "waited_seconds", "failure"
        )

    def parts(self) -> DataFrame:
        """Return the pages or files of successful pulls."""
        successful_pulls = (
            self.outcomes().where("failure IS NULL").select("pull_id", "waited_seconds")
        )
        bodies = self.stored.where("part_number IS NOT NULL").select(
            "pull_id", "part_number", "job_id", "body"
        )
        return SkewAwareLookup.stored(successful_pulls, ["pull_id"]).join(bodies)

    def files(self) -> DataFrame:
        """Return the raw export files, ready for the landing zone."""
        return self.parts().selectExpr(
            "job_id", "part_number - 1 AS file_number", "body"
        )

    def records(self, fields: Sequence[str]) -> DataFrame:
        """Return each record's pull id, wait time, part number and ``record_position``, then ``fields`` as strings."""
        metadata_columns = ["pull_id", "waited_seconds", "part_number"]
        parts = self.parts().select(*metadata_columns, "body")
        return (
            parse_csv_records(parts, fields)
            if self.bulk
            else explode_page_records(decode_pages(parts, fields), metadata_columns)
        )


def run_pull(
    client: CrmClient, pull_id: int, soql: str, bulk: bool, min_records: int = 0
) -> Iterator[dict]:
    """Yield one pull's rows, marking it failed if it gets fewer records than the API reported or ``min_records``."""
    received = client.received
    waited = client.waited
    failure = None
    if bulk:
        parts = (
            (job_id, body)
            for job_id, _, status, body in client.export(soql)
            if status != NO_MORE_FILES
        )
    else:
        parts = ((None, body) for _, body in client.pages(soql))
    try:
        for part_number, (job_id, body) in enumerate(parts, start=1):
            yield {
                "pull_id": pull_id,
                "part_number": part_number,
                "job_id": job_id,
                "body": body,
            }
    except ServiceError as error:
        failure = str(error)
    received = client.received - received
    waited = round(client.waited - waited)
    if failure is None and received < min_records:
        failure = f"{received} of {min_records} counted records arrived"
    yield {
        "pull_id": pull_id,
        "received": received,
        "waited_seconds": waited,
        "failure": failure,
    }


def to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row.get("body", "")) + 100
        if buffer_size >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, _PULL_ARROW_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PULL_ARROW_SCHEMA)


def build_soql_query(spec: TableSpec, condition: str) -> str:
    return f"SELECT {', '.join(spec.column_names)} FROM {spec.table_name} WHERE {condition}"


def build_marker_range_filter(
    spec: TableSpec, low: datetime | None, high: datetime | None = None
) -> str:
    """Build the SOQL condition for ``low < marker <= high``, omitting any bound that is None."""
    bounds = [(operator, time) for operator, time in ((">", low), ("<=", high)) if time]
    return " AND ".join(
        f"{spec.marking_column} {op} {time.isoformat(timespec='milliseconds')}Z"
        for op, time in bounds
    )
