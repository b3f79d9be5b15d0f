"""Tideline: incremental replication of databases, files and a CRM into a warehouse, on Spark."""

from tideline.catalog import ColumnSpec, TableId, TableSpec, read_catalog_folder
from tideline.loads.append import LoadOptions, LoadResult, load_table, reload_table
from tideline.loads.replicate import replicate
from tideline.session import build_session
from tideline.sources.base import FrameSource
from tideline.sources.crm_client import CrmService
from tideline.sources.crm_service import CrmSource
from tideline.sources.csv_files import CsvSource
from tideline.sources.parquet import ParquetSource
from tideline.warehouse.parquet import ParquetWarehouse

__all__ = [
    "ColumnSpec",
    "CrmService",
    "CrmSource",
    "CsvSource",
    "FrameSource",
    "LoadOptions",
    "LoadResult",
    "ParquetSource",
    "ParquetWarehouse",
    "TableId",
    "TableSpec",
    "build_session",
    "load_table",
    "read_catalog_folder",
    "reload_table",
    "replicate",
]
