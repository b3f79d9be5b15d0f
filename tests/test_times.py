from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import MICROSECOND, START, at
from tideline.functions.columns import local_frame
from tideline.functions.times import (
    EPOCH,
    from_micros,
    parse_instant,
    period_start,
    timestamp,
    to_micros,
)
from tideline.plans.slices import TimeSlices

TIMESTAMP_CASES = {
    "2025-03-09T02:30:00Z": at(30),
    "2025-03-09T02:30:00.000001Z": at(30) + MICROSECOND,
    "2025-03-09T08:00:00.5+05:30": at(30) + timedelta(seconds=0.5),
    "2025-03-08T23:00:00.000-0330": at(30),
    "2025-03-09T02:00:00-00:30": at(30),
    "2025-03-09T02:30:00": None,
    "2025-03-09 02:30:00Z": None,
    "2025-03-09T02:30:00.1234567Z": None,
    "2025-03-09T02:30:00+02": None,
    "2025-03-09T02:30:00Z\n": None,
    "2025-02-30T02:30:00Z": None,
    "2025-03-09T24:00:00Z": None,
    "": None,
    None: None,
}


def test_parse_instant(spark):
    df = local_frame(
        spark, [(text,) for text in TIMESTAMP_CASES], "text string"
    ).repartition(1)
    assert dict(df.select("text", parse_instant("text")).collect()) == TIMESTAMP_CASES


def test_timestamp_arithmetic_is_exact_in_dst_gap_and_at_extreme_dates(spark):
    timestamps = [at(30) + MICROSECOND, EPOCH - MICROSECOND, datetime.max, datetime.min]
    df = local_frame(spark, [(ts,) for ts in timestamps], "time timestamp_ntz")
    hour_col = period_start("time", timedelta(hours=1))
    for ts, micros, round_tripped, hour_start in df.select(
        "time", to_micros("time"), from_micros(to_micros("time")), hour_col
    ).collect():
        assert micros == (ts - EPOCH) // MICROSECOND
        assert round_tripped == ts
        assert hour_start == ts.replace(minute=0, second=0, microsecond=0)


def test_slice_upper_bound_is_inclusive(spark):
    expected = {
        at(-60): -1,
        at(-59): 0,
        START: 0,
        START + MICROSECOND: 1,
        at(60): 1,
        at(60) + MICROSECOND: 2,
    }
    df = local_frame(spark, [(ts,) for ts in expected], "time timestamp_ntz")
    assert (
        dict(
            df.select(
                "time", TimeSlices(START, timedelta(hours=1)).number(col("time"))
            ).collect()
        )
        == expected
    )


def test_timestamp_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError):
        timestamp(START.replace(tzinfo=UTC))
