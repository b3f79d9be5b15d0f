"""Traverse chains of linked rows to any depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_list, expr

from tideline.functions.columns import evaluate_once, struct_of
from tideline.operators.skew import SkewAwareLookup
from tideline.storage import materialize_with_metrics

# Chains with at most this many links are collected into an array and traversed within a single row.
MAX_GATHERED_LINKS = 2_048
# Reusing a broadcast is cheap, so take several hops per iteration when the lookup is broadcast.
HOPS_PER_BROADCAST = 3


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` and return its ``outcome``, ``root`` and ``depth``.

    The outcome is ROOTED if the path ends at a node with a null parent, DANGLING if it ends at a node
    whose parent does not exist, and CYCLE, with a null root and depth, if it never ends.

    Uses pointer doubling: each iteration extends an unresolved path with the path of the node it has
    reached, at least doubling its length. While any acyclic path is unresolved, every iteration resolves
    at least one. So once an iteration resolves none, all remaining paths lead into cycles.
    """
    parent_lookup = SkewAwareLookup.stored(
        nodes.selectExpr("node AS reached", "parent AS onward", "true AS found"),
        ["reached"],
    )
    roots_df = parent_lookup.table.filter("onward IS NULL").selectExpr(
        "reached AS node", "reached", "0L AS depth", "'ROOTED' AS outcome"
    )
    children_df = parent_lookup.table.filter("onward IS NOT NULL").selectExpr(
        "reached AS node", "onward AS reached"
    )
    paths_df = parent_lookup.join(children_df, "left").selectExpr(
        "node",
        "IF(found, reached, node) AS reached",
        "IF(found, 1L, 0L) AS depth",
        "CASE WHEN found IS NULL THEN 'DANGLING' WHEN onward IS NULL THEN 'ROOTED' END AS outcome",
    )
    unresolved_count = None
    while True:
        pointers_df = paths_df.selectExpr(
            "node AS via", "struct(reached, depth, outcome) AS ahead"
        )
        progress = SkewAwareLookup.stored(
            pointers_df, ["via"], walking=expr("count_if(ahead.outcome IS NULL)")
        )
        paths_df = progress.table.selectExpr("via AS node", "ahead.*")
        if progress.measured["walking"] in (0, unresolved_count):
            break
        unresolved_count = progress.measured["walking"]
        unresolved_df = paths_df.filter("outcome IS NULL")
        for _ in range(HOPS_PER_BROADCAST if progress.fits_in_memory else 1):
            unresolved_df = _advance_pointers(unresolved_df, progress)
        paths_df = paths_df.filter("outcome IS NOT NULL").unionByName(unresolved_df)
    return paths_df.unionByName(roots_df).selectExpr(
        "node",
        "coalesce(outcome, 'CYCLE') AS outcome",
        "IF(outcome IS NULL, NULL, reached) AS root",
        "IF(outcome IS NULL, NULL, depth) AS depth",
    )


def walk_chains(
    links_df: DataFrame, start: str, reaching: str | None = None
) -> DataFrame:
    """Traverse each ``chain`` from the ``node`` named ``start`` and return the visited links with a 1-based ``step``.

    Traversal follows ``next`` within a chain until it is null, missing or already visited. If ``reaching``
    is given, only paths that visit a link where that column is true are returned.

    ``links_df`` should be materialized, with one narrow row per chain and node. Nearly all chains are short
    and need a single shuffle. Long chains use pointer-doubling joins and are never collected into one row.
    """
    long_chains = SkewAwareLookup.stored(
        links_df.groupBy("chain")
        .count()
        .filter(f"count > {MAX_GATHERED_LINKS}")
        .select("chain"),
        ["chain"],
    )
    if not long_chains.rows:
        return _walk_collected_chains(links_df, start, reaching)
    visited_df = _walk_by_pointer_doubling(
        long_chains.join(links_df, "left_semi"), start
    )
    if reaching:
        visited_df = SkewAwareLookup.stored(
            visited_df.filter(reaching).select("chain").distinct(), ["chain"]
        ).join(visited_df, "left_semi")
    return _walk_collected_chains(
        long_chains.join(links_df, "left_anti"), start, reaching
    ).unionByName(visited_df)


def _advance_pointers(paths_df: DataFrame, progress: SkewAwareLookup) -> DataFrame:
    joined_df = progress.join(
        paths_df.selectExpr("*", "IF(outcome IS NULL, reached, NULL) AS via"), "left"
    )
    return joined_df.selectExpr(
        "node",
        "coalesce(ahead.reached, reached) AS reached",
        "depth + coalesce(ahead.depth, 0) AS depth",
        "coalesce(outcome, ahead.outcome) AS outcome",
    )


def _walk_collected_chains(
    links_df: DataFrame, start: str, reaching: str | None
) -> DataFrame:
    chains_df = links_df.groupBy("chain").agg(
        collect_list(struct_of(links_df.columns)).alias("links")
    )
    chains_df = evaluate_once(chains_df, {"nodes": col("links.node")})
    # Convert node references to 1-based array positions. Position 0 means the node is missing.
    position_cols = {
        "first": array_position("nodes", start).cast("int"),
        "following": expr(
            "transform(links, link -> coalesce(int(array_position(nodes, link.next)), 0))"
        ),
    }
    next_sql = "element_at(following, element_at(path, -1))"
    extend_sql = f"IF({next_sql} = 0 OR array_contains(path, {next_sql}), path, concat(path, array({next_sql})))"
    filter_sql = (
        f"exists(path, place -> element_at(links, place).{reaching})"
        if reaching
        else "true"
    )
    path_sql = f"aggregate(following, array(first), (path, unused) -> {extend_sql}, path -> IF({filter_sql}, path, NULL))"
    return (
        evaluate_once(chains_df, position_cols)
        .filter("first > 0")
        .selectExpr(
            f"posexplode(transform({path_sql}, place -> element_at(links, place))) AS (steps, link)"
        )
        .selectExpr("link.*", "steps + 1L AS step")
    )


def _walk_by_pointer_doubling(links_df: DataFrame, start: str) -> DataFrame:
    """Traverse chains with pointers that jump ``stride`` steps, doubling the visited length in each iteration."""
    join_keys = ["chain", "node"]
    jumps_df = links_df.filter("next IS NOT NULL").selectExpr(
        *join_keys, "next AS landing"
    )
    visited_df = links_df.filter(col("node") == start).selectExpr(
        *join_keys, "1L AS step"
    )
    previous_count = None
    stride = 1
    while True:
        jump_lookup = SkewAwareLookup.stored(jumps_df, join_keys)
        next_df = jump_lookup.join(visited_df).selectExpr(
            "chain", "landing AS node", f"step + {stride} AS step"
        )
        visited_df, metrics = materialize_with_metrics(
            visited_df.union(next_df)
            .groupBy(*join_keys)
            .agg(F.min("step").alias("step"))
        )
        if metrics["rows"] == previous_count:
            return links_df.join(visited_df, join_keys).select(
                *links_df.columns, "step"
            )
        midpoints_df = jump_lookup.table.selectExpr(
            "chain", "node AS origin", "landing AS node"
        )
        jumps_df = jump_lookup.join(midpoints_df).selectExpr(
            "chain", "origin AS node", "landing"
        )
        previous_count = metrics["rows"]
        stride = stride * 2
