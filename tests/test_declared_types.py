from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from tests.support import ITEMS, at, row_multiset, items
from tideline import ColumnSpec, TableSpec
from tideline.functions.columns import local_frame
from tideline.functions.declared_types import DeclaredType, to_catalog_type
from tideline.operators.constraints import (
    summarize_column_violations,
    conform_to_schema,
    summarize_key_violations,
)

# Input strings and their expected cast results for each declared type. None marks an invalid input.
CAST_CASES = {
    "VARCHAR(3)": {
        "abc": "abc",
        " a ": " a ",
        "": "",
        "abcd": None,
        "abc ": None,
        "😀é😀": "😀é😀",
    },
    "CHAR(2)": {"a": "a", "abc": None},
    "SMALLINT": {
        " +12 ": 12,
        "-32768": -32768,
        "32768": None,
        "12.5": None,
        "12.0": None,
        "1e2": None,
        "": None,
    },
    "INTEGER": {
        "0" * 30 + "7": 7,
        "7\n": None,
        "\t7": None,
        "٧": None,
        "1,000": None,
        "+": None,
    },
    "BIGINT": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "NUMERIC(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        "999.994": Decimal("999.99"),
        "999.995": None,
        " .5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "1.5E2": Decimal("150.00"),
        "0e99": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "1e2147483647": None,
        "1,5": None,
        "NaN": None,
        "1d": None,
    },
    "BOOLEAN": {"TRUE": True, " fAlse ": False, "t": None, "1": None, "yes": None},
    "DATE": {
        " 2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-1": None,
        "2025": None,
        "0000-01-01": None,
    },
    "TIMESTAMP": {
        "2025-03-09 02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-03-09T04:30:00+02:00": datetime(2025, 3, 9, 2, 30),
        "now": None,
    },
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("declared", CAST_CASES)
def test_strings_are_cast_strictly(spark, either_mode, declared):
    spec = TableSpec("s", "t", "odd.name", (), (ColumnSpec("odd.name", declared),))
    input_df = local_frame(
        spark,
        [(text, text) for text in [*CAST_CASES[declared], None]],
        "text string, `odd.name` string",
    )
    expected = [
        (text, value, "odd.name" if value is None else "")
        for text, value in CAST_CASES[declared].items()
    ]
    assert row_multiset(
        conform_to_schema(input_df.repartition(1), spec)
    ) == row_multiset([*expected, (None, None, "")])


def test_typed_values_are_cast_only_when_lossless(spark):
    columns = [
        ("whole", "INTEGER"),
        ("half", "INTEGER"),
        ("big", "SMALLINT"),
        ("zoned", "TIMESTAMP"),
    ]
    spec = TableSpec(
        "s", "t", "zoned", (), tuple(ColumnSpec(*column) for column in columns)
    )
    input_df = spark.sql(
        "SELECT 2.0D whole, 2.5D half, 70000 big, TIMESTAMP'2025-03-09 02:00:00Z' zoned"
    )
    assert row_multiset(conform_to_schema(input_df, spec)) == row_multiset(
        [(2, None, None, at(0), "half,big")]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("character varying (7)", DeclaredType(StringType(), 7)),
        ("numeric(9, 3)", DeclaredType(DecimalType(9, 3))),
        ("TIMESTAMP(6) WITHOUT TIME ZONE", DeclaredType(TimestampNTZType())),
        ("int8", DeclaredType(LongType())),
        ("UUID", DeclaredType(StringType())),
    ],
)
def test_parses_type_aliases(text, expected):
    assert DeclaredType.parse(text) == expected
    assert (
        DeclaredType.parse(to_catalog_type(expected.spark_type)).spark_type
        == expected.spark_type
    )


def test_invalid_value_is_counted_in_one_violation_category(spark):
    input_df = local_frame(
        spark,
        [("x", "too long", None), (None, "", None)],
        "id string, label string, changed_at string",
    )
    expected = [("id", 2, 1, 0, 1), ("label", 2, 0, 1, 0), ("changed_at", 2, 0, 0, 0)]
    assert row_multiset(summarize_column_violations(input_df, ITEMS)) == row_multiset(
        expected
    )
    assert row_multiset(
        summarize_column_violations(items(spark), ITEMS)
    ) == row_multiset((name, 0, 0, 0, 0) for name in ITEMS.column_names)


def test_summarizes_key_violations(spark):
    batch_df = items(spark, *[(key, "a", None) for key in (1, 1, 1, 2, 3, None, None)])
    target_df = items(spark, *[(key, "a", None) for key in (2, 2, 9, None)])
    assert row_multiset(
        summarize_key_violations(batch_df, ["id", "label"], target_df)
    ) == row_multiset([(7, 2, 1, 2, 1, 6, False)])
    assert row_multiset(
        summarize_key_violations(items(spark), ["id"], target_df)
    ) == row_multiset([(0, 0, 0, 0, 0, 0, True)])
