"""One YAML file that names the catalog, the sources and the warehouse. See ``examples/replication.yaml``."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tideline.catalog import TableId, TableSpec, read_catalog_folder, read_yaml
from tideline.database import Database
from tideline.errors import ConfigurationError
from tideline.operators.extract import BATCH_SIZE
from tideline.plans.backlog import BULK_THRESHOLD
from tideline.sources.base import LowerCaseSource, Source
from tideline.sources.crm_client import CrmService
from tideline.sources.crm_service import CrmSource
from tideline.sources.csv_files import CsvSource
from tideline.sources.jdbc import JdbcSource
from tideline.sources.parquet import ParquetSource
from tideline.warehouse.base import Warehouse
from tideline.warehouse.parquet import ParquetWarehouse
from tideline.warehouse.relational import DEFAULT_STATE_TABLE, RelationalWarehouse


@dataclass(frozen=True)
class Config:
    """Replication config. ``${NAME}`` environment variables in connection settings are expanded on use."""

    catalog: list[TableSpec]
    sources: dict[str, dict[str, str]] = field(repr=False)
    warehouse: dict[str, str] = field(repr=False)
    batch_size: int = BATCH_SIZE
    bulk_threshold: int = BULK_THRESHOLD

    @classmethod
    def read(cls, path: str | Path) -> Config:
        """Read a config file, resolving the catalog folder relative to it."""
        settings = read_yaml(Path(path))
        try:
            catalog = read_catalog_folder(Path(path).parent / settings.pop("catalog"))
            connections = settings.pop("sources"), settings.pop("warehouse")
            return cls(
                catalog,
                *connections,
                **{name: int(value) for name, value in settings.items()},
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ConfigurationError(
                f"{path} has a missing or unknown setting: {error}"
            ) from error

    def select(self, names: list[str]) -> list[TableSpec]:
        """Return the specs matching the given ``schema.table`` or schema names, or all specs if none are given.

        CRM column names are lowercased to match the warehouse and the source returned by :meth:`open_source`.
        """
        valid_names = {
            name for spec in self.catalog for name in (spec.schema_name, str(spec.id))
        }
        if unknown_names := sorted(set(names) - valid_names):
            raise ConfigurationError(
                f"the catalog does not declare {', '.join(unknown_names)}"
            )
        selected = [
            spec
            for spec in self.catalog
            if not names or spec.schema_name in names or str(spec.id) in names
        ]
        crm_schemas = {
            name
            for name, settings in self.sources.items()
            if settings.get("format") == "crm"
        }
        return [
            spec.in_lower_case() if spec.schema_name in crm_schemas else spec
            for spec in selected
        ]

    def open_source(
        self, spark: SparkSession, schema_name: str, run_at: datetime
    ) -> Source:
        match _expand_env_vars(self.sources.get(schema_name, {})):
            case {"format": "parquet", "root": root, **options}:
                return ParquetSource(spark, root, **options)
            case {"format": "csv", "root": root, **options}:
                return CsvSource(spark, root, **options)
            case {"format": "jdbc", "url": url, **properties}:
                return JdbcSource(Database(spark, url, properties, self.batch_size))
            case {
                "format": "crm",
                "base_url": url,
                "client_id": client,
                "client_secret": secret,
                **options,
            }:
                int_options = {
                    name: int(value)
                    for name, value in options.items()
                    if name != "grant_type"
                }
                service = CrmService(url, client, secret, **{**options, **int_options})
                return LowerCaseSource(CrmSource(spark, service, run_at), self.catalog)
        raise ConfigurationError(
            f"the schema {schema_name} needs a complete parquet, csv, jdbc or crm source"
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        match _expand_env_vars(self.warehouse):
            case {"format": "parquet", "root": root}:
                return ParquetWarehouse(spark, root)
            case {"format": "jdbc", "url": url, **properties}:
                state_table = TableId(
                    *properties.pop("state_table", str(DEFAULT_STATE_TABLE)).split(
                        ".", 1
                    )
                )
                return RelationalWarehouse(
                    Database(spark, url, properties, self.batch_size), state_table
                )
        raise ConfigurationError("the warehouse needs a parquet root or a jdbc url")


def _expand_env_vars(settings: dict[str, str]) -> dict[str, str]:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ConfigurationError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return {
        name: re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        for name, value in settings.items()
    }
