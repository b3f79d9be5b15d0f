"""Read CSV from files or from a string column, resolving fields by header name."""

from __future__ import annotations

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, transform
from pyspark.sql.types import StringType, StructField, StructType

from tideline.catalog import TableSpec
from tideline.errors import CatalogMismatchError
from tideline.functions.columns import (
    quote_identifiers,
    evaluate_once,
    local_frame,
    quote_identifier,
    sql_string_literal,
    union_all,
)
from tideline.functions.csv_text import (
    unescape_cell,
    split_csv_cells,
    split_csv_records,
)
from tideline.operators.extract import select_declared_columns
from tideline.operators.validation import schemas_to_live_columns
from tideline.session import register_pickle_by_value
from tideline.sources.base import Source
from tideline.storage import FileSystem, arrow_file_system, escape_glob

MAX_HEADER_BYTES = 1 << 20

# PostgreSQL's CSV dialect: quotes are doubled, null is an unquoted empty field and an empty string is "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_csv_records(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``body`` into one row per record: the file's other columns, ``record_position`` and ``fields`` as strings.

    Fields are resolved against each file's own header, so column order and count may vary between
    files. Empty and missing fields are null.
    """
    passthrough_columns = quote_identifiers(
        name for name in files.columns if name != "body"
    )
    with_lines = evaluate_once(files, {"_lines": split_csv_records("body")})
    with_header = evaluate_once(
        with_lines, {"_header": split_csv_cells(get("_lines", 0))}
    )
    field_literals = [sql_string_literal(field.replace('"', '""')) for field in fields]
    field_indices = expr(
        f"transform(array({', '.join(field_literals)}), name -> int(array_position(_header, name)) - 1)"
    )
    lines = evaluate_once(with_header, {"_places": field_indices}).selectExpr(
        *passthrough_columns,
        "_places",
        "posexplode(_lines) AS (record_position, _line)",
    )
    with_cells = evaluate_once(
        lines.filter("record_position > 0"), {"_cells": split_csv_cells(col("_line"))}
    )
    with_values = evaluate_once(
        with_cells,
        {
            "_texts": transform(
                "_places", lambda index: unescape_cell(get("_cells", index))
            )
        },
    )
    field_exprs = [
        f"_texts[{index}] AS {quote_identifier(field)}"
        for index, field in enumerate(fields)
    ]
    return with_values.selectExpr(*passthrough_columns, "record_position", *field_exprs)


def read_csv_bodies(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read each CSV file's ``path`` and ``body``. Only for files of bounded size, such as downloads."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    return reader.text(directory, wholetext=True).selectExpr(
        "_metadata.file_path AS path", "value AS body"
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files of any size that share a header, using ``schema`` if given and string columns otherwise.

    A header mismatch fails the read instead of mapping columns by position. Pass ``line_end`` to
    preserve line breaks inside values exactly; otherwise the line separator is detected per file.
    """
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **CSV_DIALECT,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema, lineSep=line_end)


def list_csv_paths(
    spark: SparkSession, directories: Sequence[str], glob_pattern: str = "*.csv"
) -> DataFrame:
    """Recursively list the ``path`` of each non-empty file matching ``glob_pattern``, without opening any files."""
    if not directories:
        return local_frame(spark, [], "path string")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    files = reader.load([escape_glob(directory) for directory in directories])
    return files.filter("length > 0").select("path")


def read_csv_files(paths: DataFrame) -> list[DataFrame]:
    """Read CSV files of any size as string columns, returning one DataFrame per distinct header.

    Executors read each file's first line. Only paths and headers are collected, much like a Spark file listing.
    """

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = pa.array(
                map(_read_first_line, batch["path"].to_pylist()), pa.binary()
            )
            yield batch.append_column("header", headers)

    register_pickle_by_value()
    paths_by_header = defaultdict(list)
    for path, header in sorted(
        paths.mapInArrow(add_headers, "path string, header binary").collect()
    ):
        paths_by_header[bytes(header)].append(escape_glob(path))
    return [
        read_csv(
            paths.sparkSession,
            file_paths,
            _build_string_schema(header),
            line_end=None if b"\r" in header else "\n",
        )
        for header, file_paths in paths_by_header.items()
    ]


class CsvSource(Source):
    """Source for CSV tables at ``<root>/<layout>``, a file or directory. Values are cast and validated on load.

    Column order and count may vary between files, but every file must contain all declared columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: str = "{schema}/{table}"
    ):
        super().__init__(spark)
        self._root = root
        self._layout = layout

    def scan(self, spec: TableSpec) -> DataFrame:
        if not (dfs := self._layouts(spec)):
            raise CatalogMismatchError(f"the source has no table {spec.id}")
        return union_all(select_declared_columns(df, spec) for df in dfs)

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        schemas = {}
        for spec in specs:
            if dfs := self._layouts(spec):
                common_fields = [
                    field
                    for field in dfs[0].schema
                    if all(field.name in df.columns for df in dfs)
                ]
                schemas[spec.id] = StructType(common_fields)
        return schemas_to_live_columns(self.spark, "source", schemas)

    def _layouts(self, spec: TableSpec) -> list[DataFrame]:
        path = f"{self._root}/{self._layout.format(schema=spec.schema_name, table=spec.table_name)}"
        return read_csv_files(
            list_csv_paths(self.spark, FileSystem(self.spark, path).matching(path), "*")
        )


def _build_string_schema(header: bytes) -> StructType:
    column_names = next(csv.reader(header.decode("utf-8-sig").splitlines()))
    return StructType([StructField(name, StringType()) for name in column_names])


def _read_first_line(path: str) -> bytes:
    file_system, file_path = arrow_file_system(quote(path, safe="/:@"))
    with file_system.open_input_stream(file_path) as stream:
        return io.BufferedReader(stream).readline(MAX_HEADER_BYTES)
