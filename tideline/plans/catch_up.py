"""Split a large backlog into consecutive catch-up runs of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from tideline.functions.columns import local_frame, sql_string_literal
from tideline.functions.times import timestamp
from tideline.operators.ordered import RangePartitioning, running_max, total
from tideline.storage import materialize

# Each lookup prefetches the marker groups where later runs are likely to end: those up to LOOKAHEAD
# rows before each subsequent budget boundary, and those larger than 1 / LOOKAHEAD of the budget.
LOOKAHEAD = 16

_RUNS_SCHEMA = (
    "table_name string, run_number int, cursor_before timestamp_ntz, cursor_after timestamp_ntz, "
    "row_count bigint, over_budget boolean"
)


def plan_catch_up(
    markers_df: DataFrame, cursor: datetime, budget_divisor: int
) -> DataFrame:
    """Split each table's backlog into consecutive runs of at most 1 / ``budget_divisor`` of its rows.

    ``markers_df`` has a ``table_name`` and a ``marker`` per source row. A cursor cannot split rows that
    share a marker, so a marker group larger than the budget gets its own run, flagged ``over_budget``.

    The start and end offsets of each marker group are materialized in Spark. Each run's boundary depends
    on the previous run, so boundaries are looked up sequentially. Any two consecutive runs together exceed
    the budget, so the number and size of the lookups depend only on the divisor, not on the data.
    """
    backlog_df = markers_df.filter(col("marker") > timestamp(cursor))
    groups_df = backlog_df.groupBy("table_name", "marker").agg(expr("count(*) AS tied"))
    running_aggs = {"earlier": total("tied"), "previous_marker": running_max("marker")}
    scanned_df = RangePartitioning.sampled(backlog_df, ["table_name"], ["marker"]).scan(
        groups_df, before=running_aggs
    )
    offsets_df = materialize(scanned_df.selectExpr("*", "earlier + tied AS through"))

    row_counts = backlog_df.groupBy("table_name").count().collect()
    plans = [
        _TablePlan(name, row_count, -(-row_count // budget_divisor), cursor)
        for name, row_count in row_counts
    ]
    while unfinished_plans := [plan for plan in plans if not plan.is_finished]:
        marker_groups = offsets_df.filter(
            " OR ".join(plan.wanted_sql() for plan in unfinished_plans)
        ).collect()
        for plan in unfinished_plans:
            plan.advance(
                [
                    group
                    for group in marker_groups
                    if group.table_name == plan.table_name
                ]
            )
    return local_frame(
        markers_df.sparkSession,
        [run for plan in plans for run in plan.runs],
        _RUNS_SCHEMA,
    )


@dataclass
class _TablePlan:
    """The catch-up runs planned so far for one table."""

    table_name: str
    rows: int
    budget: int
    cursor: datetime
    planned: int = 0
    runs: list[tuple] = field(default_factory=list)

    @property
    def is_finished(self) -> bool:
        return self.planned == self.rows

    def wanted_sql(self) -> str:
        boundaries = [
            *range(self.planned + self.budget, self.rows, self.budget),
            self.rows,
        ]
        boundary_filters = [
            f"(earlier < {boundary} AND through > {boundary - LOOKAHEAD})"
            for boundary in boundaries
        ]
        size_filter = f"tied > {self.budget // LOOKAHEAD + 1}"
        return f"(table_name = {sql_string_literal(self.table_name)} AND ({' OR '.join([size_filter, *boundary_filters])}))"

    def advance(self, marker_groups: Sequence[Row]) -> None:
        """Append runs while the next run's budget boundary falls within one of ``marker_groups``."""
        while not self.is_finished:
            boundary = min(self.planned + self.budget, self.rows)
            group = next(
                (
                    group
                    for group in marker_groups
                    if group.earlier < boundary <= group.through
                ),
                None,
            )
            if group is None:
                return
            include_group = group.through == boundary or group.earlier == self.planned
            end_marker, end_offset = (
                (group.marker, group.through)
                if include_group
                else (group.previous_marker, group.earlier)
            )
            run_number = len(self.runs) + 1
            row_count = end_offset - self.planned
            self.runs.append(
                (
                    self.table_name,
                    run_number,
                    self.cursor,
                    end_marker,
                    row_count,
                    row_count > self.budget,
                )
            )
            self.cursor, self.planned = end_marker, end_offset
