"""Tests for job side effects: which files selected jobs do and do not write."""

from pathlib import Path

import pytest

from tideline.jobs import catalog, recovery
from tideline.loads import append


@pytest.mark.parametrize("job", [catalog.watermark_sync, catalog.bootstrap_targets])
def test_cursor_jobs_write_no_target_rows(spark, data_root, tmp_path, monkeypatch, job):
    monkeypatch.setattr("tideline.storage.shared_folder", lambda session: str(tmp_path))
    job(spark, str(data_root / "sf0.001"))
    written_files = list(tmp_path.rglob("*.parquet"))
    assert written_files and all("state" in path.parts for path in written_files)


def test_resume_job_injects_failure_mid_write(spark, data_root, monkeypatch):
    original_write_part = append.write_part
    incomplete_dirs = []

    def write_part_spy(df, part_dir, *args, **metrics):
        incomplete_dirs.append(part_dir)
        result = original_write_part(df, part_dir, *args, **metrics)
        incomplete_dirs.remove(part_dir)
        return result

    monkeypatch.setattr(append, "write_part", write_part_spy)
    report_df = recovery.replicate_catalog_resume(spark, str(data_root / "sf0.001"))
    [failed_dir] = map(Path, incomplete_dirs)
    assert (
        "order_status_history" in failed_dir.parts
        and not (failed_dir / "_SUCCESS").exists()
    )
    row = report_df.filter("table_name = 'order_status_history'").first()
    assert row.rows_run_one == 0 < row.rows_run_two
