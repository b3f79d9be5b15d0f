import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset
from tideline.operators import skew
from tideline.operators.skew import SkewAwareLookup, find_frequent_values, find_hot_keys


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 10 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, either_join, how):
    facts_df = make_skewed_df(spark, 600)
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "id * 2 AS twice")
    assert row_multiset(
        SkewAwareLookup.stored(lookup_df, ["key"]).join(facts_df, how)
    ) == row_multiset(facts_df.join(lookup_df, "key", how))


def test_large_lookup_is_not_broadcast(spark, monkeypatch):
    assert SkewAwareLookup.stored(spark.range(100), ["id"]).fits_in_memory
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert not SkewAwareLookup.stored(spark.range(100), ["id"]).fits_in_memory


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    [heavy_hitter] = find_frequent_values(
        make_skewed_df(spark, 600_000).withColumn("all", lit(1)), "key", 0.01, ["all"]
    ).collect()
    assert (heavy_hitter.key, heavy_hitter.total_rows) == (7, 400_000)
    assert abs(heavy_hitter.estimated_rows - 200_000) <= 400


def test_empty_input_has_no_hot_keys(spark):
    assert find_hot_keys(make_skewed_df(spark, 0), col("key")) == []
