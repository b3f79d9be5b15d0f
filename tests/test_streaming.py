"""Tests for streaming loads with out-of-order rows and a crash immediately after a batch commit."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    CONTACTS,
    ITEMS,
    MICROSECOND,
    VERSIONS,
    at,
    row_multiset,
    column,
    items,
    run_timestamp,
)
from tideline import load_table
from tideline.functions.columns import local_frame
from tideline.sources.crm_exports import RESPONSE_SCHEMA
from tideline.streaming import keyed
from tideline.streaming.append import append_stream
from tideline.streaming.dimension import VersionHistory
from tideline.streaming.exports import ExportIngest
from tideline.streaming.keyed import KeyedTable
from tideline.streaming.order_postings import OrderPostings
from tideline.streaming.sinks import run_available_now
from tideline.streaming.status_events import ArrivalWindows, DistinctEvents, OrderStatus
from tideline.warehouse.table import Table

EVENT_SCHEMA = (
    "order_status_event_id bigint, order_id bigint, new_status string, occurred_at timestamp_ntz, "
    "recorded_at timestamp_ntz, source_event_id string, sla_status string"
)
ORDER_SCHEMA = "order_id bigint, created_at timestamp_ntz"
POSTING_SCHEMA = "posting_id bigint, order_ref bigint, created_at timestamp_ntz, posted_at timestamp_ntz, amount_doc int"
FIRST_BATCH = [
    (3, 1, "again", at(0), at(90), "shop-a", "MET"),
    (2, 1, "SHIPPED", at(5), at(4), "shop-b", "MET"),
]
LAST_BATCH = [(1, 1, "PLACED", at(0), at(1), "shop-a", "BREACHED")]


class StreamInput:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def receive(self, *rows):
        local_frame(self._spark, rows, self._schema).write.mode("append").parquet(
            self._folder
        )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def drain_with_crash(monkeypatch):
    """Return a function that runs a stream, crashes it, and restarts it.

    The crash occurs after the first table commit but before Spark marks the batch as complete.
    """
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("crashed")

    def crash_and_restart(make_writer):
        writer = make_writer()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(Table, "commit", commit_and_crash)
            run_available_now(writer)
        run_available_now(make_writer())

    return crash_and_restart


def test_append_stream_keeps_late_rows_without_duplicates(
    spark, warehouse, tmp_path, checkpoint, drain_with_crash
):
    load_table(
        warehouse.target(ITEMS), items(spark, (1, "a", at(10))), run_timestamp(1)
    )
    source = StreamInput(spark, tmp_path / "in", ITEMS.source_schema)
    for rows in ([(2, "tie", at(10)), (3, "new", at(30))], [(4, "late", at(20))]):
        source.receive(*rows)
        drain_with_crash(
            lambda: append_stream(
                source.stream, warehouse.target(ITEMS), checkpoint, run_timestamp(2)
            )
        )
    assert column(warehouse.target(ITEMS).read(), "id") == [1, 3, 4]
    assert warehouse.target(ITEMS).cursor == at(30)


@pytest.mark.parametrize(
    "kind, expected",
    [
        (DistinctEvents, [(*LAST_BATCH[0], 2, at(90)), (*FIRST_BATCH[1], 1, at(4))]),
        (OrderStatus, [(1, "SHIPPED", at(5), 2, at(0), 3, True)]),
        (ArrivalWindows, [("shop", at(0), 3, 1, 1, 90 * 60_000_000)]),
    ],
    ids=["distinct events", "order status", "arrival windows"],
)
def test_event_tables_count_each_row_exactly_once(
    spark, warehouse, tmp_path, checkpoint, drain_with_crash, kind, expected
):
    source = StreamInput(spark, tmp_path / "in", EVENT_SCHEMA)
    table = kind(warehouse.table("s", "t"))
    source.receive(*FIRST_BATCH)
    drain_with_crash(lambda: table.writer(source.stream, checkpoint))
    source.receive(*LAST_BATCH)
    run_available_now(table.writer(source.stream, checkpoint))
    assert (
        row_multiset(table.read())
        == row_multiset(warehouse.table("s", "t").read())
        == row_multiset(expected)
    )


def test_late_version_splits_scd2_interval(
    spark, warehouse, tmp_path, checkpoint, drain_with_crash, monkeypatch
):
    monkeypatch.setattr(keyed, "RANGE_ROWS", 2)
    monkeypatch.setattr(keyed, "SAMPLED_KEYS_PER_RANGE", 1)
    history = VersionHistory(warehouse.table("s", "t"), VERSIONS)
    history.merge(
        items(spark, (1, "a", at(1)), (1, "c", at(9)), (2, "x", at(1)), (3, "y", at(1)))
    )
    source = StreamInput(spark, tmp_path / "in", ITEMS.source_schema)
    source.receive((1, "b", at(5)), (2, "fixed", at(1)))
    drain_with_crash(lambda: history.writer(source.stream, checkpoint))
    history.merge(items(spark, (1, "d", at(12))))
    assert len(warehouse.table("s", "t").parts) == 3
    assert row_multiset(
        warehouse.table("s", "t").read().select("label", "valid_to")
    ) == row_multiset(
        [
            ("a", at(5)),
            ("b", at(9)),
            ("c", at(12)),
            ("d", None),
            ("fixed", None),
            ("y", None),
        ]
    )


def test_export_ingest_recovers_from_crash_between_table_commits(
    spark, warehouse, tmp_path, checkpoint, drain_with_crash
):
    def make_response(response_id, *csv_lines):
        return (
            response_id,
            "job",
            "JobComplete",
            0,
            at(0),
            200,
            "\n".join(["Id,Score,LastModifiedDate", *csv_lines]),
        )

    ingest = ExportIngest(
        warehouse.table("s", "t"), warehouse.table("s", "bad"), CONTACTS
    )
    source = StreamInput(spark, tmp_path / "in", RESPONSE_SCHEMA)
    later_response = make_response(2, "a,2,2025-03-09T02:00:00Z", "b,1,never")
    source.receive(later_response)
    drain_with_crash(lambda: ingest.writer(source.stream, checkpoint))
    source.receive(make_response(1, "a,1,2025-03-09T03:00:00+01:00"), later_response)
    run_available_now(ingest.writer(source.stream, checkpoint))
    assert row_multiset(ingest.read().select("id", "score")) == row_multiset([("a", 2)])
    assert column(ingest.quarantined(), "reason") == ["no instant: LastModifiedDate"]


def test_orders_join_postings_and_unmatched_orders_are_emitted_once(
    spark, warehouse, tmp_path, checkpoint, drain_with_crash
):
    week = timedelta(days=7)
    pre_epoch = datetime(1969, 1, 1)
    far_future = at(100_000)
    order_rows = [
        (1, pre_epoch),
        (2, at(0)),
        (2, at(0)),
        (3, at(0)),
        (4, at(0)),
        (5, far_future),
    ]
    posting_rows = [
        (1, pre_epoch),
        (2, at(-1)),
        (2, at(0)),
        (2, at(0) + week),
        (3, at(0) + week + MICROSECOND),
        (9, far_future),
    ]
    orders = StreamInput(spark, tmp_path / "orders", ORDER_SCHEMA)
    postings = StreamInput(spark, tmp_path / "postings", POSTING_SCHEMA)
    order_postings = OrderPostings(warehouse.table("s", "t"), hot_orders=[2, 4])

    postings.receive(
        *[
            (posting_id, *posting, at(0), 1)
            for posting_id, posting in enumerate(posting_rows)
        ]
    )
    orders.receive(*order_rows[:2])
    drain_with_crash(
        lambda: order_postings.writer(orders.stream, postings.stream, checkpoint)
    )
    orders.receive(*order_rows[2:])
    postings.receive((6, 9, far_future, at(0), 1))
    run_available_now(order_postings.writer(orders.stream, postings.stream, checkpoint))
    expected_before_close = [(1, 0), (2, 2), (2, 3), (3, None), (4, None)]
    assert row_multiset(
        order_postings.read().select("order_id", "posting_id")
    ) == row_multiset(expected_before_close)
    for _ in range(2):
        order_postings.close(local_frame(spark, order_rows, orders.stream.schema))
    assert row_multiset(
        order_postings.read().select("order_id", "posting_id")
    ) == row_multiset([*expected_before_close, (5, None)])


def test_late_postings_fail_stream_until_quarantine_table_is_configured(
    spark, warehouse, tmp_path, checkpoint
):
    orders = StreamInput(spark, tmp_path / "orders", ORDER_SCHEMA)
    postings = StreamInput(spark, tmp_path / "postings", POSTING_SCHEMA)
    strict_join = OrderPostings(warehouse.table("s", "t"))
    orders.receive((1, at(0)), (2, at(600)))
    postings.receive((1, 2, at(600), at(0), 1))
    run_available_now(strict_join.writer(orders.stream, postings.stream, checkpoint))
    postings.receive((2, 1, at(5), at(0), 1), (3, 2, at(601), at(0), 1))
    with pytest.raises(
        StreamingQueryException, match="1 rows came more than 1:00:00 late"
    ):
        run_available_now(
            strict_join.writer(orders.stream, postings.stream, checkpoint)
        )
    assert column(strict_join.read(), "posting_id") == [1]

    lenient_join = OrderPostings(
        warehouse.table("s", "t"), late=warehouse.table("s", "late")
    )
    run_available_now(lenient_join.writer(orders.stream, postings.stream, checkpoint))
    lenient_join.close(local_frame(spark, [(1, at(0)), (2, at(600))], ORDER_SCHEMA))
    assert row_multiset(
        lenient_join.read().select("order_id", "posting_id")
    ) == row_multiset([(2, 1), (2, 3)])
    assert row_multiset(
        warehouse.table("s", "late").read().select("stream", "posting_id")
    ) == row_multiset([("postings", 2)])


def make_counts_table(table: Table) -> KeyedTable:
    return KeyedTable(
        table, "id", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )


def test_small_upsert_keeps_keys_unique_and_rewrites_only_affected_part(
    spark, warehouse
):
    counts_table = make_counts_table(warehouse.table("s", "t"))
    counts_table.upsert(spark.range(1_100_000).selectExpr("id", "1L AS n"))
    parts_before = warehouse.table("s", "t").parts
    counts_table.upsert(spark.range(-10, 1_000).selectExpr("id", "1L AS n"))
    updated_table = warehouse.table("s", "t")
    assert (
        len(parts_before) >= 3
        and len(set(parts_before) - set(updated_table.parts)) == 1
    )
    stats_df = updated_table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "count_if(n = 2)", "max(n)"
    )
    assert stats_df.first() == (1_100_010, 1_100_010, 1_000, 2)


def test_upsert_routes_string_and_null_keys_correctly_across_range_splits(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "RANGE_ROWS", 40)
    counts_table = make_counts_table(warehouse.table("s", "t"))
    expected = Counter()
    rng = random.Random(0)
    for batch_size in (200, 3, 0, 150):
        keys = [
            rng.choice(["", "a", "Z", "é", "😀", "\uffff"]) + str(rng.randrange(60))
            for _ in range(batch_size)
        ]
        keys += [None] * bool(batch_size)
        parts_before = warehouse.table("s", "t").parts
        counts_table.upsert(
            local_frame(spark, [(key, 1) for key in keys], "id string, n long")
        )
        expected.update(keys)
        assert row_multiset(warehouse.table("s", "t").read()) == row_multiset(
            expected.items()
        )
        assert len(set(parts_before) - set(warehouse.table("s", "t").parts)) <= len(
            keys
        )
    assert len(warehouse.table("s", "t").parts) > 8
