"""Streaming ingestion of CRM export downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tideline.catalog import TableSpec
from tideline.functions.columns import quote_identifiers
from tideline.operators.records import (
    DELIVERY_ORDER,
    ID,
    MODIFIED,
    select_accepted,
    current_versions,
    select_rejected,
    validate_records,
)
from tideline.sources.crm_exports import filter_downloads
from tideline.sources.csv_files import parse_csv_records
from tideline.storage import cached
from tideline.streaming.keyed import KeyedTable
from tideline.streaming.sinks import MicroBatch, for_each_batch
from tideline.warehouse.table import Table


class ExportIngest:
    """Maintains the latest version of each CRM object, including deleted ones, and quarantines invalid records."""

    def __init__(self, table: Table, quarantine: Table, spec: TableSpec):
        self._spec = spec
        self._current = KeyedTable(table, ID.lower(), current_versions)
        self._quarantine = KeyedTable(
            quarantine, DELIVERY_ORDER[0], lambda df: df.dropDuplicates(DELIVERY_ORDER)
        )

    def writer(self, responses: DataFrame, checkpoint: str) -> DataStreamWriter:
        records_df = parse_csv_records(
            filter_downloads(responses).select("response_id", "body"),
            self._spec.column_names,
        )
        validated_df = validate_records(records_df, self._spec, modified_at=MODIFIED)
        self._current.create(select_accepted(validated_df))
        self._quarantine.create(select_rejected(validated_df))
        return for_each_batch(validated_df, checkpoint, self._ingest)

    def read(self) -> DataFrame:
        return self._current.read().select(
            *quote_identifiers(self._spec.in_lower_case().column_names), "modified_at"
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def _ingest(self, batch: MicroBatch) -> None:
        # Each table records the batch ID separately, so a crash between the upserts cannot create duplicates.
        with cached(batch.rows) as validated_df:
            self._quarantine.upsert(select_rejected(validated_df), batch)
            self._current.upsert(select_accepted(validated_df), batch)
