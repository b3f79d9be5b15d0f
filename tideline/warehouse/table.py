"""Versioned Parquet tables with atomic commits.

Spark stages each batch in a new folder under ``data/``, invisible to readers until committed. A commit
is a small JSON manifest under ``commits/`` that lists the table's folders, schema and cursor. The
highest-numbered commit defines the current version, so rows and cursor are updated atomically.
Commits never overwrite or delete files, which gives readers snapshot isolation.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract
from pyspark.sql.types import StructType

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.errors import ConcurrentCommitError, TidelineError
from tideline.functions.columns import local_frame
from tideline.operators.cursors import StateRow
from tideline.storage import FileSystem, write_with_metrics

PART_LABEL_COLUMN = "part_label"

_TIME_FIELDS = {
    "first_marker",
    "last_marker",
    "first_run",
    "last_run",
    "highest_watermark",
    RUN_TIMESTAMP_COLUMN,
}


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files, with min/max statistics for data skipping."""

    folder: str
    rows: int
    first_marker: datetime | None = None
    last_marker: datetime | None = None
    first_run: datetime | None = None
    last_run: datetime | None = None
    label: str | None = None
    first_key: int | str | None = None


def write_part(
    rows: DataFrame,
    folder: str,
    marker: Column | None = None,
    omit: Sequence[str] = (),
    **metrics: Column,
) -> tuple[Part, dict]:
    """Write rows as an uncommitted part. Return the part and the values of any additional ``metrics``."""
    range_aggs = _ranges(rows, marker)
    stats = write_with_metrics(rows, folder, omit, **range_aggs, **metrics)
    part = Part(folder, **{name: stats[name] for name in ["rows", *range_aggs]})
    return part, {name: stats[name] for name in metrics}


def build_external_part(rows: DataFrame, folder: str, marker: Column) -> Part:
    """Build a part for files stored outside the table, reading only their markers and run timestamps."""
    range_aggs = [column.alias(name) for name, column in _ranges(rows, marker).items()]
    stats = rows.agg(expr("count(*) AS rows"), *range_aggs).collect()[0]
    return Part(
        FileSystem(rows.sparkSession, folder).absolute(folder), **stats.asDict()
    )


@dataclass(frozen=True)
class Table:
    """A snapshot of a table at one version. Version 0 means the table has not been created."""

    spark: SparkSession = field(repr=False)
    path: str
    version: int = 0
    schema: StructType | None = None
    parts: tuple[Part, ...] = ()
    state: StateRow | None = None
    notes: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Table:
        """Open the table at the given version, defaulting to the latest."""
        fs = FileSystem(spark, path)
        version = _find_latest_version(fs, path) if version is None else version
        if version == 0:
            return cls(spark, path)
        manifest = json.loads(
            fs.read_text(_commit_file(path, version)), object_hook=_parse_timestamps
        )
        parts = tuple(
            Part(**{**part, "folder": _resolve_path(path, part["folder"])})
            for part in manifest["parts"]
        )
        state = StateRow(**manifest["state"]) if manifest["state"] else None
        return cls(
            spark,
            path,
            version,
            StructType.fromJson(manifest["schema"]),
            parts,
            state,
            manifest["notes"],
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def refreshed(self) -> Table:
        return Table.open(self.spark, self.path)

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read this version, or only the given parts. Columns added since a part was written read as null."""
        if self.schema is None:
            raise TidelineError(f"there is no table at {self.path}")
        folders = [part.folder for part in (self.parts if parts is None else parts)]
        if not folders:
            return local_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame, marker: Column | None = None) -> Part:
        """Write rows for a later commit."""
        return write_part(rows, self.new_folder(), marker)[0]

    def stage_labelled(
        self, rows: DataFrame, marker: Column | None = None, max_file_rows: int = 0
    ) -> list[Part]:
        """Stage one part per ``part_label`` value in a single partitioned write."""
        folder = self.new_folder()
        rows.write.partitionBy(PART_LABEL_COLUMN).option(
            "maxRecordsPerFile", max_file_rows
        ).parquet(folder)
        staged_df = self.spark.read.schema(rows.schema).parquet(folder)
        range_aggs = [
            column.alias(name) for name, column in _ranges(staged_df, marker).items()
        ]
        partition_stats = (
            staged_df.groupBy(col(PART_LABEL_COLUMN).alias("label"))
            .agg(expr("count(*) AS rows"), *range_aggs)
            .collect()
        )
        parts = [
            Part(f"{folder}/{PART_LABEL_COLUMN}={row.label}", **row.asDict())
            for row in partition_stats
        ]
        return sorted(parts, key=lambda part: part.label)

    def commit(
        self,
        add: Iterable[Part] = (),
        remove: Iterable[Part] = (),
        notes: dict | None = None,
        **changes,
    ) -> Table:
        """Commit the next version, adding and removing parts, merging notes and updating ``schema`` or ``state``.

        Raises :class:`ConcurrentCommitError` if this version is no longer the latest.
        """
        removed = set(remove)
        parts = (
            *(part for part in self.parts if part not in removed),
            *(part for part in add if part.rows),
        )
        table = replace(
            self,
            version=self.version + 1,
            parts=parts,
            notes={**self.notes, **(notes or {})},
            **changes,
        )
        manifest = {
            "schema": table.schema.toNullable().jsonValue(),
            "parts": [
                {**asdict(part), "folder": self.relative(part)} for part in parts
            ],
            "state": table.state._asdict() if table.state else None,
            "notes": table.notes,
        }
        manifest_json = json.dumps(manifest, default=datetime.isoformat)
        if not FileSystem(self.spark, self.path).publish_text(
            manifest_json, _commit_file(self.path, table.version)
        ):
            raise ConcurrentCommitError(
                f"{self.path} has changed since version {self.version} was read"
            )
        return table

    def append(self, rows: DataFrame, notes: dict | None = None) -> Table:
        """Append rows. Skip the commit if the table exists and there are no rows or notes to add."""
        part = self.stage(rows)
        if self.exists and not part.rows and not notes:
            return self
        return self.commit(add=[part], schema=self.schema or rows.schema, notes=notes)

    def replace_with(self, rows: DataFrame) -> Table:
        """Atomically replace the table's contents."""
        return self.commit(
            add=[self.stage(rows)], remove=self.parts, schema=rows.schema
        )

    def relative(self, part: Part) -> str:
        return part.folder.removeprefix(f"{self.path}/")

    def owns(self, part: Part) -> bool:
        return self.relative(part).startswith("data/")

    def unlisted_folders(self) -> list[str]:
        """List folders this version does not reference: replaced data and rejected or in-progress batches."""
        referenced = {
            self.relative(part).split("/")[1] for part in self.parts if self.owns(part)
        }
        names = FileSystem(self.spark, self.path).names(f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def expired_folders(self, cutoff: datetime) -> list[str]:
        """List the table's own folders that have been neither referenced nor modified since ``cutoff`` (UTC)."""
        fs, snapshot = FileSystem(self.spark, self.path), self.refreshed()
        expired = {
            folder
            for folder in snapshot.unlisted_folders()
            if fs.modified_at(folder) < cutoff
        }
        while (
            snapshot.exists
            and fs.modified_at(_commit_file(self.path, snapshot.version)) >= cutoff
        ):
            snapshot = Table.open(self.spark, self.path, snapshot.version - 1)
            expired &= set(snapshot.unlisted_folders())
        return sorted(expired)


def part_path_column() -> Column:
    """Return a column with each row's part path, in the format of :meth:`Table.relative`.

    Only valid for rows that come directly from :meth:`Table.read` and belong to parts the table owns.
    """
    return regexp_extract(
        "_metadata.file_path",
        rf"(data/[0-9a-f]{{32}}(/{PART_LABEL_COLUMN}=[^/]+)?)/[^/]+$",
        1,
    )


def _ranges(rows: DataFrame, marker: Column | None) -> dict[str, Column]:
    range_aggs = {}
    if marker is not None:
        range_aggs |= {"first_marker": F.min(marker), "last_marker": F.max(marker)}
    if RUN_TIMESTAMP_COLUMN in rows.columns:
        range_aggs |= {
            "first_run": F.min(RUN_TIMESTAMP_COLUMN),
            "last_run": F.max(RUN_TIMESTAMP_COLUMN),
        }
    return range_aggs


def _resolve_path(path: str, folder: str) -> str:
    return f"{path}/{folder}" if folder.startswith("data/") else folder


def _commit_file(path: str, version: int) -> str:
    return f"{path}/commits/{version:010d}.json"


def _find_latest_version(fs: FileSystem, path: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    low, high = 0, 1
    while fs.exists(_commit_file(path, high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if fs.exists(_commit_file(path, mid)) else (low, mid)
    return low


def _parse_timestamps(entries: dict) -> dict:
    return {
        name: datetime.fromisoformat(value) if name in _TIME_FIELDS and value else value
        for name, value in entries.items()
    }
