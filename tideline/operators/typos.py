"""Fuzzy matching of spellings that differ only by typos across two tables.

Two spellings match if they share a fuzzy match key: every spelling has keys covering one typo, and core names
also have keys covering two. That is hundreds of keys per name, so candidates are first blocked on the far fewer
keys of their distinct prefixes. Small blocks are compared pairwise. Only spellings in oversized blocks, such as
all those starting with "international", are joined on their full keys. Both paths find exactly the matching pairs.

Spark estimates an exploded DataFrame to be as small as its input, and would collect it on the driver to
broadcast it. Every join here therefore uses a sort-merge hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, posexplode, xxhash64

from tideline.functions.names import (
    is_fuzzy_match,
    fuzzy_match_keys,
    prefix_blocking_keys,
    name_prefix,
)
from tideline.session import get_shuffle_partitions
from tideline.storage import materialize

# Maximum block size for pairwise comparison. Affects performance only, not results.
MAX_COMPARED_SPELLINGS = 200


def find_similar_spellings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each distinct ``spelling`` in ``left`` with its fuzzy matches in ``right``, returned as ``similar``.

    Both inputs have the columns ``spelling`` and ``is_core``, and may contain duplicate spellings.
    """
    combined_df = left.withColumn("is_ours", lit(True)).unionByName(
        right.withColumn("is_ours", lit(False))
    )
    deduplicated_df = (
        combined_df.dropna(subset="spelling")
        .groupBy("is_ours", "spelling")
        .agg(expr("bool_or(is_core) AS is_core"))
    )
    texts = materialize(deduplicated_df).withColumn(
        "start", name_prefix(col("spelling"))
    )
    blocks = materialize(_find_shared_prefix_keys(texts))
    oversized_block_texts = texts.join(
        blocks.filter("is_crowded").select("start").distinct().hint("merge"), "start"
    )
    return (
        _compare_within_blocks(texts, blocks.filter("NOT is_crowded"))
        .union(_join_on_full_keys(oversized_block_texts))
        .distinct()
    )


def _find_shared_prefix_keys(texts: DataFrame) -> DataFrame:
    """Return the prefixes for each blocking ``key`` on both sides, flagging oversized blocks as ``is_crowded``."""
    prefix_counts = texts.groupBy("start").agg(
        expr("count_if(is_ours) AS ours"), expr("count_if(NOT is_ours) AS theirs")
    )
    exploded_df = _repartition_for_explode(prefix_counts, "start").select(
        "*", posexplode(prefix_blocking_keys(col("start"))).alias("place", "key")
    )
    block_window = Window.partitionBy("key")
    left_count = F.sum("ours").over(block_window)
    right_count = F.sum("theirs").over(block_window)
    # A prefix needs only one blocking key to match itself.
    is_needed = (count("*").over(block_window) > 1) | col("is_first")
    flagged_df = exploded_df.withColumn("is_first", col("place") == 0).withColumns(
        {
            "is_shared": is_needed & (left_count > 0) & (right_count > 0),
            "is_crowded": left_count + right_count > MAX_COMPARED_SPELLINGS,
        }
    )
    return flagged_df.filter("is_shared").select(
        "key", "start", "ours", "theirs", "is_crowded"
    )


def _compare_within_blocks(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    right_prefixes = blocks.filter("theirs > 0").selectExpr(
        "key", "start AS their_start"
    )
    prefix_pairs = (
        blocks.filter("ours > 0")
        .join(right_prefixes.hint("merge"), "key")
        .select("start", "their_start")
        .distinct()
    )
    right = texts.filter("NOT is_ours").selectExpr(
        "start AS their_start", "spelling AS similar", "is_core AS core_too"
    )
    candidate_pairs = prefix_pairs.join(
        texts.filter("is_ours").hint("merge"), "start"
    ).join(right.hint("merge"), "their_start")
    is_match = is_fuzzy_match(
        col("spelling"), col("is_core"), col("similar"), col("core_too")
    )
    return candidate_pairs.filter(is_match).select("spelling", "similar")


def _join_on_full_keys(texts: DataFrame) -> DataFrame:
    exploded_df = _repartition_for_explode(texts, "spelling").withColumn(
        "key", explode(fuzzy_match_keys(col("spelling"), col("is_core")))
    )
    right = exploded_df.filter("NOT is_ours").selectExpr("key", "spelling AS similar")
    return (
        exploded_df.filter("is_ours")
        .join(right.hint("merge"), "key")
        .select("spelling", "similar")
    )


def _repartition_for_explode(rows: DataFrame, column: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise process the small input in a single task."""
    # Partition by a hash because Spark would optimize away a repartition on the preceding grouping column.
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), xxhash64(column))
