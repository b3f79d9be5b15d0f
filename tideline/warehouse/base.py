"""Abstract base classes for warehouses and their target tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tideline.catalog import TableSpec
from tideline.functions.times import EPOCH
from tideline.operators.cursors import StateRow
from tideline.warehouse.table import Part

log = logging.getLogger(__name__)

# Minimum and maximum values of the leading key column.
KeyRange = tuple[int, int] | tuple[str, str]


class Target(ABC):
    """The warehouse table for a table spec, together with its state row."""

    def __init__(self, spark: SparkSession, spec: TableSpec, state: StateRow | None):
        self.spark = spark
        self.spec = spec
        self.state = state

    @property
    def cursor(self) -> datetime | None:
        """The stored cursor, if there is one."""
        return self.state.highest_watermark if self.state else None

    def starting_cursor(self) -> datetime:
        """Return the next load's cursor: the stored one, falling back to the maximum loaded marker, then the epoch."""
        return self.cursor or self.highest_marker() or EPOCH

    def raised_state(
        self, cursor: datetime | None, run_at: datetime | None
    ) -> StateRow:
        return (self.state or StateRow.of(self.spec, None, None)).raised(cursor, run_at)

    def start_after(self, cursor: datetime) -> None:
        """Make the next load skip rows up to and including ``cursor``. A later stored cursor is preserved."""
        self.create()
        self.commit(None, self.raised_state(cursor, None))

    def make_ready(self, run_at: datetime) -> datetime:
        """Create the table and initialize its cursor if either is missing, then return the cursor."""
        self.create()
        if self.cursor is None:
            self.commit(None, self.raised_state(self.starting_cursor(), run_at))
        if (
            self.state.marking_column or self.spec.marking_column
        ).lower() != self.spec.marking_column.lower():
            log.warning(
                "the cursor of %s was kept for the column %s",
                self.spec.id,
                self.state.marking_column,
            )
        return self.cursor

    @abstractmethod
    def create(self) -> bool:
        """Create the table with the declared columns and the run timestamp. Return False if it already exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all committed rows."""

    @abstractmethod
    def highest_marker(self, after: datetime | None = None) -> datetime | None:
        """Return the maximum committed marker, considering only values later than ``after`` if given."""

    @abstractmethod
    def new_folder(self) -> str:
        """Return a staging path where a batch stays invisible to readers during validation."""

    @abstractmethod
    def rivals(
        self, batch: Part, key_range: KeyRange | None = None
    ) -> DataFrame | None:
        """Return the committed rows whose keys might conflict with a batch, or None if no conflict is possible.

        With a sequential key, the batch's ``key_range`` covers only a small fraction of the table.
        """

    @abstractmethod
    def commit(
        self, batch: Part | None, state: StateRow, replace: bool = False
    ) -> None:
        """Append a batch, or overwrite the table if ``replace`` is set, and store the state row atomically."""


class Warehouse(ABC):
    """A set of targets and the state table that holds their cursors."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def target(self, spec: TableSpec) -> Target:
        return self.targets([spec])[0]

    @abstractmethod
    def targets(self, specs: Sequence[TableSpec]) -> list[Target]:
        """Open several targets with a single read of the state table. The targets need not exist yet."""

    @abstractmethod
    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return the actual columns of the target tables."""

    @abstractmethod
    def state(self) -> DataFrame:
        """Return the full state table."""

    @abstractmethod
    def upsert_state(self, candidates_df: DataFrame) -> None:
        """Upsert candidate rows into the state table. Cursors and run times never move backwards."""
