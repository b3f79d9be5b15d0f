"""Repair of selected days in a target without a full reload."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tideline.errors import LoadRejectedError
from tideline.functions.columns import union_all
from tideline.functions.times import timestamp
from tideline.loads.append import (
    CHECKED_LOAD_OPTIONS,
    count_key_violations,
    stage_and_validate,
)
from tideline.sources.base import Source, as_source
from tideline.warehouse.parquet import ParquetTarget
from tideline.warehouse.table import Part


def reload_days(
    target: ParquetTarget,
    source: Source | DataFrame,
    days: Sequence[date],
    run_at: datetime,
) -> None:
    """Atomically replace the rows whose marker falls on one of ``days`` with the current source rows for those days.

    Only these days are read from the source, and only overlapping parts are rewritten. Rows after the
    cursor are left for the next load, and the cursor is unchanged.

    Raises :class:`LoadRejectedError` if a reloaded row is invalid or its key conflicts with a retained row.
    """
    if not days:
        return
    spec = target.spec
    cursor = target.make_ready(run_at)

    def should_reload(df: DataFrame) -> Column:
        marker = spec.marker(df)
        is_requested_day = (
            marker.cast("date").cast("string").isin([day.isoformat() for day in days])
        )
        return coalesce(is_requested_day & (marker <= timestamp(cursor)), lit(False))

    source = as_source(source, spec)
    source_df = union_all(
        source.read_after(spec, after, bulk=True, until=until)
        for after, until in _iter_date_ranges(days)
    )
    prepared = stage_and_validate(
        target,
        source_df.filter(should_reload(source_df)),
        run_at,
        CHECKED_LOAD_OPTIONS,
        against_target=False,
    )
    prepared.result.raise_if_refused()

    table = target.table
    affected_parts = [part for part in table.parts if _overlaps_any_day(part, days)]
    existing_df = table.read(affected_parts)
    rewritten_part = table.stage(
        existing_df.filter(~should_reload(existing_df)), spec.marker(existing_df)
    )
    retained_df = table.read(
        [rewritten_part, *(part for part in table.parts if part not in affected_parts)]
    )
    # A primary key that includes the marker cannot conflict with a row from another day.
    can_conflict = spec.primary_keys and spec.marking_column not in spec.primary_keys
    if can_conflict and count_key_violations(target, prepared.batch, retained_df):
        raise LoadRejectedError(
            f"{spec.id} has keys of these days on other days too; reload those days as well"
        )
    target.change(add=[rewritten_part, prepared.batch], remove=affected_parts)


def _iter_date_ranges(days: Sequence[date]) -> Iterator[tuple[datetime, datetime]]:
    """Yield (exclusive start, inclusive end) timestamps for each range of consecutive days."""
    for _, group in groupby(
        enumerate(sorted(set(days))), key=lambda entry: entry[1].toordinal() - entry[0]
    ):
        consecutive_days = [day for _, day in group]
        yield datetime.combine(
            consecutive_days[0] - timedelta(days=1), time.max
        ), datetime.combine(consecutive_days[-1], time.max)


def _overlaps_any_day(part: Part, days: Sequence[date]) -> bool:
    return bool(part.first_marker) and any(
        part.first_marker.date() <= day <= part.last_marker.date() for day in days
    )
