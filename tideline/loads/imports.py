"""Incremental ingestion of CSV extracts stored as ``<root>/yyyy/MM/dd/<table>/<job>/*.csv``."""

from __future__ import annotations

import uuid
from datetime import datetime

from tideline.functions.columns import union_all
from tideline.loads.append import (
    CHECKED_LOAD_OPTIONS,
    LoadResult,
    empty_load_result,
    stage_and_validate,
)
from tideline.operators.extract import select_declared_columns
from tideline.sources.csv_files import list_csv_paths, read_csv_files
from tideline.storage import FileSystem, escape_glob, path_segment
from tideline.warehouse.parquet import ParquetTarget

_IMPORTED_FILES_KEY = "imported_files"


def import_new_files(
    target: ParquetTarget, root: str, run_at: datetime, lower_case: bool = False
) -> LoadResult:
    """Append the table's not-yet-imported files regardless of the cursor, parsing each with its own header.

    The rows, the manifest of imported files and the new cursor are committed atomically. Any invalid row or
    duplicate key rejects the whole load. Set ``lower_case`` to lowercase the header names to match the target.
    """
    spark, spec = target.spark, target.spec
    target.create()
    folders = FileSystem(spark, root).matching(
        f"{escape_glob(root)}/*/*/*/{path_segment(spec.table_name)}"
    )
    paths_df = list_csv_paths(spark, folders)
    manifests = target.table.notes.get(_IMPORTED_FILES_KEY, [])
    if manifests:
        imported_paths_df = spark.read.schema(paths_df.schema).parquet(
            *(f"{target.table.path}/{name}" for name in manifests)
        )
        paths_df = paths_df.join(imported_paths_df, "path", "left_anti")
    if not (csv_dfs := read_csv_files(paths_df)):
        return empty_load_result(target, run_at)

    normalized_dfs = (
        df.toDF(*map(str.lower, df.columns)) if lower_case else df for df in csv_dfs
    )
    source_df = union_all(select_declared_columns(df, spec) for df in normalized_dfs)
    prepared = stage_and_validate(
        target, source_df, run_at, CHECKED_LOAD_OPTIONS, against_target=True
    )
    new_manifest = f"imports/{uuid.uuid4().hex}"
    paths_df.hint("rebalance").write.parquet(f"{target.table.path}/{new_manifest}")
    return prepared.commit(notes={_IMPORTED_FILES_KEY: [*manifests, new_manifest]})
