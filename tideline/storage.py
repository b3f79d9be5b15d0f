"""Shared storage utilities built on the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import lru_cache

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tideline.errors import ConfigurationError
from tideline.functions.times import EPOCH

# Characters that would end a path segment, act as a glob or hide a folder from Spark's listing.
_UNSAFE_IN_PATH = re.compile(r"^[._]|[\x00-\x1f/\\%:=*?\[\]{}]")
_FOLDER_SCOPE_KEY = "spark.tideline.folderScope"


class FileSystem:
    """A thin wrapper around the Hadoop file system operations used by commits and exports."""

    def __init__(self, spark: SparkSession, root: str):
        self._path, hadoop_conf = _get_hadoop_handles(spark)
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return an absolute path that Spark can resolve from any working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return the modification time of a file or folder, in UTC."""
        return EPOCH + timedelta(
            milliseconds=self._fs.getFileStatus(self._path(path)).getModificationTime()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> bool:
        """Rename a staged file or folder to its final path. Return False if the destination exists."""
        destination = self._path(path)
        if self._fs.exists(destination):
            return False
        self._fs.mkdirs(destination.getParent())
        if self._fs.rename(self._path(staging_path), destination):
            return True
        if self._fs.exists(destination):
            return False
        raise OSError(f"could not rename {staging_path} to {path}")

    @contextmanager
    def made_for_a_while(self, folder: str) -> Iterator[None]:
        """Create a temporary folder and delete it recursively on exit. The folder must not already exist."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._fs.mkdirs(self._path(folder))
        try:
            yield
        finally:
            self._fs.delete(self._path(folder), True)

    def publish_text(self, text: str, path: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.publish(staging_path, path)


def path_segment(name: str) -> str:
    """Convert a name from the data or catalog to a single path segment, percent-encoding unsafe characters."""
    return _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match.group()):02X}", name)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def arrow_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python workers."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tideline/{spark.conf.get(_FOLDER_SCOPE_KEY, '')}{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Place the session's new folders under a temporary parent folder that is deleted on exit.

    Any results that read from these folders must be written out before the block ends.
    """
    previous_scope = spark.conf.get(_FOLDER_SCOPE_KEY, "")
    scope = f"run-{uuid.uuid4().hex}/"
    scope_folder = f"{shared_folder(spark)}/tideline/{scope}"
    with FileSystem(spark, scope_folder).made_for_a_while(scope_folder):
        spark.conf.set(_FOLDER_SCOPE_KEY, scope)
        try:
            yield
        finally:
            spark.conf.set(_FOLDER_SCOPE_KEY, previous_scope)


def write_with_metrics(
    rows: DataFrame, folder: str, omit: Sequence[str] = (), **metrics: Column
) -> dict:
    """Write a new Parquet folder and return the row count (``rows``) and other metrics from the same pass.

    Metrics are collected in the write tasks, which Spark counts only once even if they are retried.
    Columns in ``omit`` are available to the metrics but are not written.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, expr("count(*) AS rows"), *metric_exprs).drop(
        *omit
    ).write.parquet(folder)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the metrics collected during the write."""
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    observed_metrics = write_with_metrics(rows, folder, **metrics)
    return spark.read.schema(rows.schema).parquet(folder), observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to the shared folder and reading back. The data survives executor loss."""
    return materialize_with_metrics(rows)[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across writes and unpersist it on exit. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    """Return Hadoop's Path class and config. Cached because JVM class lookup is slower than most file operations."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )
