"""Table specs: the columns to replicate, the cursor column for incremental loads, and the primary key."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tideline.errors import ConfigurationError
from tideline.functions.columns import local_frame, quote_identifier
from tideline.functions.declared_types import DeclaredType, to_catalog_type

RUN_TIMESTAMP_COLUMN = "dw_run_timestamp"
TABLE_KEY = ["schema_name", "table_name"]

# Nullability values that mean NOT NULL (case-insensitive).
REQUIRED_PATTERN = "(?i:no|false)"

CATALOG_SCHEMA = (
    "schema_name string, table_name string, marking_column string, primary_keys array<string>, "
    "column_specs array<struct<name: string, type: string, nullability: string>>"
)


class TableId(NamedTuple):
    """A schema-qualified table name. Tables with the same name in different schemas are independent."""

    schema_name: str
    table_name: str

    def __str__(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullability: str | None = "yes"

    @property
    def required(self) -> bool:
        return re.fullmatch(REQUIRED_PATTERN, self.nullability or "") is not None

    @property
    def declared_type(self) -> DeclaredType:
        return DeclaredType.parse(self.type)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a replicated table. The source and target schemas are both named after the source system."""

    schema_name: str
    table_name: str
    marking_column: str
    primary_keys: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def like(
        cls,
        df: DataFrame,
        name: str,
        marking_column: str,
        primary_keys: Sequence[str] = (),
    ) -> TableSpec:
        """Build a spec named ``schema.table`` from a DataFrame's schema, with all columns nullable."""
        schema_name, _, table_name = name.partition(".")
        fields = [field for field in df.schema if field.name != RUN_TIMESTAMP_COLUMN]
        columns = tuple(
            ColumnSpec(field.name, to_catalog_type(field.dataType)) for field in fields
        )
        return cls(
            schema_name, table_name, marking_column, tuple(primary_keys), columns
        )

    @property
    def id(self) -> TableId:
        return TableId(self.schema_name, self.table_name)

    @property
    def copied_columns(self) -> list[ColumnSpec]:
        """The columns to load, deduplicated by name and excluding the source's own run timestamp."""
        columns_by_name: dict[str, ColumnSpec] = {}
        for column in self.columns:
            columns_by_name.setdefault(column.name, column)
        return [
            column
            for name, column in columns_by_name.items()
            if name != RUN_TIMESTAMP_COLUMN
        ]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.copied_columns]

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [
                StructField(c.name, c.declared_type.spark_type)
                for c in self.copied_columns
            ]
        )

    @property
    def target_schema(self) -> StructType:
        return self.source_schema.add(RUN_TIMESTAMP_COLUMN, TimestampNTZType())

    def marker(self, df: DataFrame) -> Column:
        """Return the cursor column as a UTC timestamp, whether stored as a timestamp, date or ISO string."""
        source_type = df.schema[self.marking_column].dataType
        return expr(
            DeclaredType(TimestampNTZType()).read_sql(
                quote_identifier(self.marking_column), source_type
            )
        )

    def labels(self) -> list[Column]:
        """Return the schema and table names as literal columns for multi-table reports."""
        return [lit(value).alias(name) for name, value in zip(TABLE_KEY, self.id)]

    def with_column(self, column: ColumnSpec) -> TableSpec:
        return replace(self, columns=(*self.columns, column))

    def with_unbounded_text(self, names: Sequence[str]) -> TableSpec:
        """Return a copy with the given columns widened to unbounded ``TEXT``."""
        return replace(
            self,
            columns=tuple(
                replace(c, type="TEXT") if c.name in names else c for c in self.columns
            ),
        )

    def in_lower_case(self) -> TableSpec:
        """Return a copy with lowercase column names, as used for CRM objects in the warehouse."""
        return replace(
            self,
            marking_column=self.marking_column.lower(),
            primary_keys=tuple(name.lower() for name in self.primary_keys),
            columns=tuple(
                replace(column, name=column.name.lower()) for column in self.columns
            ),
        )


def read_catalog_folder(folder: str | Path) -> list[TableSpec]:
    """Read table specs from ``<folder>/<schema>/<table>.yaml``, ordered by schema and table."""
    specs = [_read_table_spec(path) for path in Path(folder).glob("*/*.yaml")]
    if not specs:
        raise ConfigurationError(f"no <schema>/<table>.yaml declarations in {folder}")
    return sorted(specs, key=lambda spec: spec.id)


def read_yaml(path: Path) -> dict:
    """Read a YAML file with all scalars as strings, so an unquoted ``no`` is not parsed as a boolean."""
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(
            "reading YAML files needs the PyYAML package"
        ) from error
    try:
        return yaml.load(path.read_text(encoding="utf-8"), Loader=yaml.BaseLoader) or {}
    except OSError as error:
        raise ConfigurationError(f"cannot read {path}: {error.strerror}") from error
    except yaml.MarkedYAMLError as error:
        raise ConfigurationError(
            f"{path}, line {error.problem_mark.line + 1}: {error.problem}"
        ) from None


def _read_table_spec(path: Path) -> TableSpec:
    raw_spec = read_yaml(path)
    try:
        columns = tuple(ColumnSpec(**column) for column in raw_spec["columns"])
        primary_keys = tuple(raw_spec.get("primary_keys") or ())
        return TableSpec(
            path.parent.name,
            path.stem,
            raw_spec["marking_column"],
            primary_keys,
            columns,
        )
    except (KeyError, TypeError) as error:
        raise ConfigurationError(
            f"{path} is not a table declaration: {error!r}"
        ) from error


def specs_from_frame(catalog_df: DataFrame) -> list[TableSpec]:
    """Collect a catalog DataFrame (one small row per table) into specs, ordered by schema and table."""
    specs = [
        TableSpec(
            row.schema_name,
            row.table_name,
            row.marking_column,
            tuple(row.primary_keys),
            tuple(
                ColumnSpec(c.name, c.type, c.nullability)
                for c in row.column_specs
                if c and c.name is not None
            ),
        )
        for row in catalog_df.collect()
    ]
    return sorted(specs, key=lambda spec: spec.id)


def specs_to_frame(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Convert table specs to a catalog DataFrame."""
    rows = [
        (
            *spec.id,
            spec.marking_column,
            list(spec.primary_keys),
            [asdict(column) for column in spec.columns],
        )
        for spec in specs
    ]
    return local_frame(spark, rows, CATALOG_SCHEMA)
