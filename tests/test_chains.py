"""Test root resolution and chain traversal against sequential reference implementations."""

import random

import pytest

from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.operators import chains


def reference_resolve_chain(parents: dict, node: int) -> tuple:
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return "ROOTED" if parents[node] is None else "DANGLING", node, depth
        node = parents[node]
    return "CYCLE", None, None


def test_resolve_roots_handles_long_dangling_and_cyclic_chains(spark, either_join):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= {
        100: 999,
        101: 100,
        102: 101,
        200: 200,
        300: 302,
        301: 300,
        302: 301,
        303: 302,
    }
    parents |= {node: 35 for node in range(400, 460)}
    nodes = local_frame(spark, parents.items(), "node bigint, parent bigint")
    assert row_multiset(chains.resolve_roots(nodes)) == row_multiset(
        (node, *reference_resolve_chain(parents, node)) for node in parents
    )


@pytest.mark.parametrize("gathered", [2048, 8], ids=["gathered", "partly by doubling"])
def test_traversal_stops_at_terminal_nodes_missing_nodes_and_cycles(
    spark, monkeypatch, gathered
):
    monkeypatch.setattr(chains, "MAX_GATHERED_LINKS", gathered)
    rng = random.Random(3)
    graphs = {
        chain: {f"p{n}": f"p{rng.randrange(13)}" for n in range(rng.randrange(13))}
        for chain in range(30)
    }
    graphs[30] = {
        **{f"p{n}": f"p{n + 1}" for n in range(20)},
        "p20": None,
        "stray": "p5",
    }
    graphs[31] = {"p1": "p2", "p2": None}
    expected = []
    for chain, graph in graphs.items():
        path, node = [], "p0"
        while node in graph and node not in path:
            path.append(node)
            node = graph[node]
        expected += [
            (chain, node, graph[node], step) for step, node in enumerate(path, start=1)
        ]
    edges = [
        (chain, *edge) for chain, graph in graphs.items() for edge in graph.items()
    ]
    result = chains.walk_chains(
        local_frame(spark, edges, "chain int, node string, next string"), "p0"
    )
    assert row_multiset(result) == row_multiset(expected)
