"""Resumable backfill of a table up to its cursor, committed one time slice at a time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tideline.errors import TidelineError, VerificationError
from tideline.functions.times import timestamp
from tideline.loads.append import LoadOutcome, ProgressCallback, log_progress
from tideline.operators.constraints import cast_unchecked
from tideline.operators.extract import with_run_timestamp
from tideline.plans.slices import TimeSlices
from tideline.sinks.slices import cluster_by
from tideline.sources.base import Source, as_source
from tideline.warehouse.parquet import ParquetTarget
from tideline.warehouse.table import PART_LABEL_COLUMN, Table


def backfill(
    target: ParquetTarget,
    manifest: Table,
    source: Source | DataFrame,
    slices: TimeSlices,
    run_at: datetime,
    slices_per_scan: int = 16,
    progress: ProgressCallback = log_progress,
) -> Table:
    """Copy source rows at or before the stored cursor (all rows if there is no cursor) into a truncated target.

    The first run writes each slice's expected row count to ``manifest``, which is returned. Each slice
    is committed atomically, and only if its row count matches. Committed slices act as checkpoints,
    so a rerun processes only the remaining ones. The cursor is unchanged.

    A higher ``slices_per_scan`` means fewer source scans but more work to redo after a failure.
    """
    spec = target.spec
    source = as_source(source, target.spec)
    slice_config = f"{slices.width} from {slices.origin}"
    target.create()
    if not manifest.exists:
        manifest = _write_manifest(target, manifest, source, slices, slice_config)
    if manifest.notes["slices"] != slice_config:
        raise TidelineError(
            f"the backfill of {spec.id} was begun with slices of {manifest.notes['slices']}"
        )
    cutoff = manifest.notes["up_to"] and datetime.fromisoformat(manifest.notes["up_to"])

    expected_counts = dict(
        manifest.read().select("partition_id", "expected_records").collect()
    )
    completed_ids = set(target.table.notes.get(_completion_note_key(manifest), []))
    pending_ids = sorted(expected_counts.keys() - completed_ids)
    for offset in range(0, len(pending_ids), slices_per_scan):
        slice_ids = pending_ids[offset : offset + slices_per_scan]
        scan_end = min(slices.end(slice_ids[-1]), cutoff or datetime.max)
        source_df = cast_unchecked(
            source.read_after(
                spec, slices.end(slice_ids[0] - 1), bulk=True, until=scan_end
            ),
            spec,
        )
        marker = spec.marker(source_df)
        labelled_df = with_run_timestamp(source_df, run_at).withColumn(
            PART_LABEL_COLUMN, concat(lit("slice"), slices.number(marker))
        )
        parts_by_label = {
            part.label: part
            for part in target.table.stage_labelled(
                cluster_by(labelled_df, PART_LABEL_COLUMN), marker
            )
        }
        for slice_id in slice_ids:
            part = parts_by_label.get(f"slice{slice_id}")
            if part is None or part.rows != expected_counts[slice_id]:
                raise VerificationError(
                    f"slice {slice_id} of {spec.id} no longer has its {expected_counts[slice_id]} rows"
                )
            progress(LoadOutcome.STAGED, part.label)
            completed_ids.add(slice_id)
            target.change(
                add=[part],
                notes={_completion_note_key(manifest): sorted(completed_ids)},
            )
            progress(LoadOutcome.COMMITTED, part.label)
    return manifest


def _write_manifest(
    target: ParquetTarget,
    manifest: Table,
    source: Source,
    slices: TimeSlices,
    slice_config: str,
) -> Table:
    spec, cutoff = target.spec, target.cursor
    if any(
        part.first_marker and part.first_marker <= (cutoff or datetime.max)
        for part in target.table.parts
    ):
        raise TidelineError(
            f"the target of {spec.id} holds rows that a backfill would copy again"
        )
    source_df = source.scan(spec)
    counts_df = slices.counts(
        (
            source_df.filter(spec.marker(source_df) <= timestamp(cutoff))
            if cutoff
            else source_df
        ),
        spec,
    )
    manifest_df = counts_df.select(
        "partition_id", *slices.bounds(col("partition_id")), "expected_records"
    )
    return manifest.append(
        manifest_df,
        notes={"slices": slice_config, "up_to": cutoff and cutoff.isoformat()},
    )


def _completion_note_key(manifest: Table) -> str:
    return f"backfilled:{manifest.path.rpartition('/')[2]}"
