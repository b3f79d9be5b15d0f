"""Shard capacity checks and load balancing, based on a bounded summary of total bytes per document bucket."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class MoveRequest(NamedTuple):
    """A request to move a bucket of documents between shards. Higher ``priority`` requests are admitted first."""

    source: int
    target: int
    priority: int
    size: int


def admit_moves(
    requests: Iterable[MoveRequest], loads: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each shard's highest rejected priority (-1 if none) and the loads after the admitted moves.

    All requests are tentatively applied, so full shards can still swap documents. An overloaded shard then
    rolls back its lowest-priority incoming moves, which may cascade to their source shards. No shard ends
    above ``capacity`` unless it started above it, in which case it does not grow.
    """
    new_loads = list(loads)
    incoming_by_shard = defaultdict(list)
    priority_cutoffs = [-1] * len(loads)
    for request in sorted(requests, key=lambda request: -request.priority):
        incoming_by_shard[request.target].append(request)
        new_loads[request.source] -= request.size
        new_loads[request.target] += request.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        incoming = incoming_by_shard[shard]
        while incoming and (
            new_loads[shard] > max(capacity, loads[shard])
            or incoming[-1].priority == priority_cutoffs[shard]
        ):
            request = incoming.pop()
            priority_cutoffs[shard] = request.priority
            new_loads[request.source] += request.size
            new_loads[shard] -= request.size
            shards_to_check.append(request.source)
    return priority_cutoffs, new_loads


def balance_loads(
    bucket_sizes: dict[int, int], num_buckets: int, loads: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Assign each bucket, largest first, to the least-loaded shard. Return each bucket's shard and the new loads."""
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = [0] * num_buckets
    new_loads = list(loads)
    for bucket, size in sorted(
        bucket_sizes.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        shard = assignments[bucket] = heap[0][1]
        new_loads[shard] += size
        heapq.heapreplace(heap, (new_loads[shard], shard))
    return assignments, new_loads
