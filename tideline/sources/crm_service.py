"""Source for the live CRM API. Executors fetch marker ranges in parallel, and Spark decodes the responses."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tideline.catalog import TableSpec
from tideline.errors import ServiceError
from tideline.functions.columns import quote_identifiers, local_frame, union_all
from tideline.functions.times import EPOCH
from tideline.operators.extract import filter_after_cursor
from tideline.operators.validation import schemas_to_live_columns
from tideline.session import register_pickle_by_value
from tideline.sources.base import Source
from tideline.sources.crm_client import CrmClient, CrmService
from tideline.sources.crm_pulls import (
    PULL_SCHEMA,
    PullResults,
    to_record_batches,
    build_marker_range_filter,
    run_pull,
    build_soql_query,
)
from tideline.storage import materialize

RECORDS_PER_QUERY = 100_000
FETCH_ATTEMPTS = 2

_SECOND = timedelta(seconds=1)

# A SOQL condition and the number of matching records reported by the API.
ConditionCount = tuple[str, int]


class CrmSource(Source):
    """Source that reads CRM objects as string columns plus ``response_id`` and ``record_position``.

    Reads are partitioned into marker ranges up to ``now``, with the last range open-ended. A range that
    fails, or returns fewer records than were counted or reported, is recounted and retried. If it is
    still incomplete, the read raises :class:`ServiceError`, so a load cannot commit partial data.

    Repeated API calls may return different results, so responses are materialized to shared storage
    before they are read. A lost task reruns only its own queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        service: CrmService,
        now: datetime,
        records_per_query: int = RECORDS_PER_QUERY,
    ):
        super().__init__(spark)
        self._service = service
        self._client = CrmClient(service)
        self._now = now.replace(microsecond=0)
        self._records_per_query = records_per_query

    def scan(self, spec: TableSpec) -> DataFrame:
        out_of_range_conditions = [
            f"{spec.marking_column} = null",
            build_marker_range_filter(spec, None, EPOCH),
        ]
        condition_counts = [
            (condition, self._count(spec, condition))
            for condition in out_of_range_conditions
        ]
        return _select_records(
            self._pull(
                spec, [*condition_counts, *self._ranges(spec, EPOCH, None)], bulk=False
            ),
            spec,
        )

    def read_after(
        self,
        spec: TableSpec,
        cursor: datetime,
        bulk: bool = False,
        until: datetime | None = None,
    ) -> DataFrame:
        pulls = self._pull(spec, self._ranges(spec, cursor, until), bulk)
        return filter_after_cursor(_select_records(pulls, spec), spec, cursor, until)

    def fetch_after(
        self, spec: TableSpec, cursor: datetime, bulk: bool = False
    ) -> DataFrame:
        """Fetch all records after the cursor, truncated to the second, including those with unparseable markers."""
        return _select_records(
            self._pull(spec, self._ranges(spec, cursor, None), bulk), spec
        )

    def export_after(self, spec: TableSpec, cursor: datetime) -> DataFrame:
        """Return the :meth:`fetch_after` records as bulk export files: ``job_id``, ``file_number`` and raw ``body``."""
        return self._pull(spec, self._ranges(spec, cursor, None), bulk=True).files()

    def count_after(self, spec: TableSpec, cursor: datetime) -> DataFrame:
        return local_frame(
            self.spark,
            [(self._count(spec, build_marker_range_filter(spec, cursor)),)],
            "egress_volume bigint",
        )

    def count_all(self, spec: TableSpec) -> DataFrame:
        return local_frame(
            self.spark, [(self._count(spec, None),)], "source_rows bigint"
        )

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        object_names = {
            entry["name"].lower()
            for entry in self._client.get_list("/sobjects", "sobjects")
        }
        schemas = {}
        for spec in specs:
            if spec.table_name.lower() in object_names:
                fields = self._client.get_list(
                    f"/sobjects/{spec.table_name}/describe", "fields"
                )
                schemas[spec.id] = StructType(
                    [StructField(field["name"], StringType()) for field in fields]
                )
        return schemas_to_live_columns(self.spark, "source", schemas)

    def _pull(
        self, spec: TableSpec, condition_counts: Sequence[ConditionCount], bulk: bool
    ) -> PullResults:
        pending, completed = dict(enumerate(condition_counts)), []
        for _ in range(FETCH_ATTEMPTS):
            results = self._fetch(spec, pending, bulk)
            failures = dict(
                PullResults(results, bulk)
                .outcomes()
                .select("pull_id", "failure")
                .dropna()
                .collect()
            )
            completed.append(results.filter(~col("pull_id").isin(list(failures))))
            if not failures:
                return PullResults(union_all(completed), bulk)
            pending = {
                pull_id: (pending[pull_id][0], self._count(spec, pending[pull_id][0]))
                for pull_id in failures
            }
        raise ServiceError(
            f"{len(failures)} ranges of {spec.id} are incomplete: {failures[min(failures)]}"
        )

    def _fetch(
        self, spec: TableSpec, pending: dict[int, ConditionCount], bulk: bool
    ) -> DataFrame:
        pulls = [
            (pull_id, build_soql_query(spec, where), bulk, count)
            for pull_id, (where, count) in pending.items()
        ]
        service = self._service
        num_tasks = min(len(pulls), self._service.max_connections)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = CrmClient(service, sharers=num_tasks)
            indices = (index for batch in batches for index in batch["id"].to_pylist())
            return to_record_batches(
                row for index in indices for row in run_pull(client, *pulls[index])
            )

        register_pickle_by_value()
        return materialize(
            self.spark.range(len(pulls), numPartitions=num_tasks).mapInArrow(
                fetch_partition, PULL_SCHEMA
            )
        )

    def _ranges(
        self, spec: TableSpec, cursor: datetime, until: datetime | None
    ) -> list[ConditionCount]:
        """Build marker ranges of at most ``records_per_query`` records, unless more share a second or are future-dated."""
        start = cursor.replace(microsecond=0)
        end = until and until.replace(microsecond=0) + _SECOND
        stack = [
            (start, end, self._count(spec, build_marker_range_filter(spec, start, end)))
        ]
        ranges = []
        while stack:
            low, high, count = stack.pop()
            if count > self._records_per_query and (high or self._now) - low > _SECOND:
                midpoint = low + ((high or self._now) - low) // _SECOND // 2 * _SECOND
                lower_count = self._count(
                    spec, build_marker_range_filter(spec, low, midpoint)
                )
                stack += [
                    (midpoint, high, count - lower_count),
                    (low, midpoint, lower_count),
                ]
            elif ranges and (
                count <= 0
                or ranges[-1][2] <= 0
                or ranges[-1][2] + count <= self._records_per_query
            ):
                ranges[-1] = (ranges[-1][0], high, ranges[-1][2] + count)
            else:
                ranges.append((low, high, count))
        return [
            (build_marker_range_filter(spec, low, high), count)
            for low, high, count in ranges
        ]

    def _count(self, spec: TableSpec, condition: str | None) -> int:
        where = f" WHERE {condition}" if condition else ""
        return self._client.count(f"SELECT COUNT() FROM {spec.table_name}{where}")


def _select_records(pulls: PullResults, spec: TableSpec) -> DataFrame:
    response_id = "shiftleft(pull_id, 32) + part_number AS response_id"
    return pulls.records(spec.column_names).selectExpr(
        response_id, "record_position", *quote_identifiers(spec.column_names)
    )
