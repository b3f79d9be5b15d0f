"""Write CSV files to date-partitioned directories: ``<root>/yyyy/MM/dd/<table>/<job id>``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructType

from tideline.functions.columns import local_frame
from tideline.operators.extract import BATCH_SIZE
from tideline.session import register_pickle_by_value
from tideline.sources.csv_files import CSV_DIALECT, read_csv, read_csv_bodies
from tideline.storage import FileSystem, arrow_file_system, path_segment

_LINE_END = "\n"


@dataclass(frozen=True)
class ExportFolder:
    """The export directory for one table and day. Existing files are never overwritten."""

    spark: SparkSession
    root: str
    day: date
    table_name: str

    @property
    def relative_path(self) -> str:
        return f"{self.day:%Y/%m/%d}/{path_segment(self.table_name)}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.relative_path}"

    def export(
        self, df: DataFrame, job_id: str, max_file_rows: int = BATCH_SIZE
    ) -> bool:
        """Write a job's CSV files and publish its directory atomically. Return False if it was already exported."""
        file_system = FileSystem(self.spark, self.root)
        job_dir = f"{self.path}/{path_segment(job_id)}"
        if file_system.exists(job_dir):
            return False
        staging_dir = f"{self.path}/_{uuid.uuid4().hex}"
        df.write.options(
            **CSV_DIALECT, lineSep=_LINE_END, maxRecordsPerFile=max_file_rows
        ).csv(staging_dir)
        return file_system.publish(staging_dir, job_dir)

    def read_export(self, job_id: str, schema: StructType) -> DataFrame:
        return read_csv(
            self.spark, f"{self.path}/{path_segment(job_id)}", schema, _LINE_END
        )

    def land(self, files_df: DataFrame) -> int:
        """Write each downloaded ``body`` as is to ``<job_id>/<table>_<file_number>.csv``; return the new file count.

        Spark's writers cannot set file names, so tasks write through PyArrow file systems. Each file is
        renamed into place only once fully written, which makes task retries and reruns idempotent.
        """
        uri = FileSystem(self.spark, self.root).qualified(self.path)
        stem = path_segment(self.table_name.lower().replace(" ", "_"))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, table_dir = arrow_file_system(uri)
            for batch in batches:
                written_flags = [
                    _write_if_absent(
                        file_system,
                        f"{table_dir}/{path_segment(job_id.as_py())}",
                        f"{stem}_{file_number}.csv",
                        body,
                    )
                    for job_id, file_number, body in zip(*batch.columns)
                ]
                yield pa.record_batch({"stored": pa.array(written_flags, pa.bool_())})

        register_pickle_by_value()
        return (
            files_df.select("job_id", "file_number", "body")
            .mapInArrow(write_files, "stored boolean")
            .filter("stored")
            .count()
        )

    def landed(self) -> DataFrame:
        """Return the ``body`` of every landed file and its ``export_dir`` relative to the root."""
        if not FileSystem(self.spark, self.root).exists(self.path):
            return local_frame(self.spark, [], "export_dir string, body string")
        job_id = regexp_extract("path", r"/\d{4}/\d\d/\d\d/[^/]+/([^/]+)/[^/]+$", 1)
        # Decode twice: Spark reports paths as URIs, which percent-encodes the directory name a second time.
        for _ in range(2):
            job_id = url_decode(replace(job_id, lit("+"), lit("%2B")))
        export_dir = concat(lit(f"{self.relative_path}/"), job_id)
        return read_csv_bodies(self.spark, self.path).select(
            export_dir.alias("export_dir"), "body"
        )


def _write_if_absent(
    file_system: pyarrow.fs.FileSystem,
    directory: str,
    file_name: str,
    body: pa.StringScalar,
) -> bool:
    if file_system.get_file_info(f"{directory}/{file_name}").is_file:
        return False
    file_system.create_dir(directory)
    staging_path = f"{directory}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(staging_path) as stream:
        stream.write(body.as_buffer())
    file_system.move(staging_path, f"{directory}/{file_name}")
    return True
