import time
from datetime import UTC, datetime

import pytest

from tests.support import column
from tideline.errors import ConcurrentCommitError, ConfigurationError
from tideline.storage import (
    FileSystem,
    materialize,
    path_segment,
    shared_folder,
    temporary_folders,
)
from tideline.warehouse.table import Table


def test_staged_rows_are_not_visible_until_committed(spark, warehouse):
    table = warehouse.table("s", "t").append(spark.range(2))
    part = table.stage(spark.range(2, 4))
    assert column(table.refreshed().read(), "id") == [0, 1]
    assert table.unlisted_folders() == [part.folder]
    assert column(table.commit(add=[part]).refreshed().read(), "id") == [0, 1, 2, 3]


def test_overwrite_preserves_existing_readers_and_old_versions(spark, warehouse):
    table = warehouse.table("s", "t").append(spark.range(2))
    snapshot_df = table.read()
    table.replace_with(spark.range(5, 6))
    assert (
        column(snapshot_df, "id")
        == column(Table.open(spark, table.path, version=1).read(), "id")
        == [0, 1]
    )
    assert column(table.refreshed().read(), "id") == [5]


def test_stale_writer_cannot_commit(spark, warehouse):
    table = warehouse.table("s", "t").append(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentCommitError):
        table.append(spark.range(1, 2))
    assert column(table.refreshed().read(), "id") == [0, 1]


def test_refresh_finds_latest_version_after_many_commits(spark, warehouse):
    table = warehouse.table("s", "t").commit(schema=spark.range(0).schema)
    for _ in range(18):
        table = table.commit()
        assert table.refreshed().version == table.version


def test_special_characters_are_escaped_in_table_paths(spark, warehouse):
    assert path_segment("../a b") == "%2E.%2Fa b"
    table = warehouse.table("_s", "../t*").append(spark.range(1))
    assert [listed_table.path for listed_table in warehouse.tables()] == [table.path]
    assert column(table.read(), "id") == [0]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_folders_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1))
    with temporary_folders(spark):
        files = materialize(spark.range(2)).inputFiles()
    assert files and not any(map(FileSystem(spark, files[0]).exists, files))
    assert existing_df.count() + materialize(spark.range(3)).count() == 4


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        shared_folder(spark)


def test_folders_expire_only_when_no_recent_version_or_job_uses_them(spark, warehouse):
    def capture_cutoff() -> datetime:
        time.sleep(0.02)
        cutoff = datetime.now(UTC).replace(tzinfo=None)
        time.sleep(0.02)
        return cutoff

    first = warehouse.table("s", "t").append(spark.range(1))
    orphan = first.stage(spark.range(2))
    second = first.replace_with(spark.range(3))
    early_cutoff = capture_cutoff()
    latest = second.replace_with(spark.range(4))
    late_cutoff = capture_cutoff()
    latest.stage(spark.range(5))
    assert latest.expired_folders(early_cutoff) == sorted(
        [first.parts[0].folder, orphan.folder]
    )
    assert latest.expired_folders(late_cutoff) == sorted(
        [first.parts[0].folder, orphan.folder, second.parts[0].folder]
    )
