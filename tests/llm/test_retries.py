"""Verify that task retries, such as after executor loss, do not change operator results."""

import pytest
from pyspark import TaskContext

from tests.support import row_multiset
from tideline.llm import packing, sharding, simhash
from tideline.session import register_pickle_by_value

OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "packing": lambda df: packing.pack_sequences(df, capacity=64, group_size=100),
    "sharding": lambda df: sharding.assign_shards(
        df, sharding.build_group_edges(df, "text"), 4, max_rounds=1
    ),
}


def die_on_first_attempt(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("executor lost")


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    register_pickle_by_value("tests")
    columns = (
        "id AS doc_id",
        "string(id % 150) AS text",
        "0 AS piece",
        "id % 40 AS length",
        "id % 7 AS size",
    )
    df = spark.range(0, 200, 1, 2).selectExpr(*columns)
    assert row_multiset(
        operator(df.mapInArrow(die_on_first_attempt, df.schema))
    ) == row_multiset(operator(df))
