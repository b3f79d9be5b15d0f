"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by bin completion in a
task that receives lengths but no tokens. The least-filled sequences from all groups are then pooled and
repacked to reclaim their unused capacity. Each round processes a fraction of the previous round's chunks.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tideline.functions.columns import as_column, union_all
from tideline.llm import bpe
from tideline.llm.batches import (
    binary_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    sanitize_utf8,
)
from tideline.llm.bin_completion import pack_lengths
from tideline.llm.bpe_vocabulary import Vocabulary
from tideline.llm.groups import unpack_struct
from tideline.session import register_pickle_by_value
from tideline.storage import materialize_with_metrics

REPACK_FRACTION = 1 / 16

_PLACEMENT_SCHEMA = (
    "item long, length long, tie long, sequence_id long, offset long, reopened boolean"
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``, the tokens
    as little-endian 32-bit integers. Null or empty text produces one chunk containing only ``end_id``.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = bpe.encode_texts(vocabulary, texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], chunk_counts) + capacity * concat_ranges(
            0, chunk_counts
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts),
            binary_array(ids, np.append(starts, len(ids))),
        )

    chunks = map_slices(
        sanitize_utf8(text_column), encode_batch, "array<binary>", bpe.SLICE_BYTES
    )
    return docs.select(
        as_column(id_column).alias("doc_id"), posexplode(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {bpe.TOKEN_TYPE.itemsize} AS length",
        "ids",
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int,
    group_size: int = 20_000,
    search_nodes: int = 2_000,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Every row is assigned, including duplicates. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns are preserved. A null length counts as zero, and a length outside 0 to ``capacity``
    raises ``ValueError``. Ties in length are broken by a hash of ``doc_id`` and ``piece``. Empty input gives
    empty output.

    ``group_size`` is the target number of chunks per task. ``search_nodes`` limits backtracking per group;
    when the limit is reached, the best complete packing found so far is used.
    """
    indexed = chunks.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("item"),
        zeroifnull(col("length").cast("long")).alias("length"),
        xxhash64("doc_id", "piece").alias("tie"),
    )
    materialized, metrics = materialize_with_metrics(
        indexed, misfits=count_if(~col("length").between(0, capacity))
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}"
        )

    register_pickle_by_value()
    pending = materialized
    pending_count = metrics["rows"]
    group_offset = 0
    assignments = []
    while pending_count or not assignments:
        num_groups = max(math.ceil(pending_count / group_size), 1)
        group_id = (
            pmod(xxhash64("item", lit(group_offset)), lit(num_groups)) + group_offset
        )
        pack_group = partial(
            _pack_group,
            capacity,
            search_nodes,
            REPACK_FRACTION if num_groups > 1 else 0,
        )
        grouped = pending.select(
            "item", "length", "tie", group_id.alias("group")
        ).groupBy("group")
        packed, metrics = materialize_with_metrics(
            grouped.applyInArrow(lambda rows: pack_group(rows), _PLACEMENT_SCHEMA),
            pending=count_if("reopened"),
        )
        assignments.append(
            packed.filter("NOT reopened").select("item", "sequence_id", "offset")
        )
        pending = packed.filter("reopened")
        pending_count = metrics["pending"]
        group_offset = group_offset + num_groups
    return unpack_struct(
        materialized.join(union_all(assignments), "item"),
        "row",
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks, in order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_group(
    capacity: int, search_nodes: int, reopened_share: float, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by(
        [("length", "ascending"), ("tie", "ascending"), ("item", "ascending")]
    )
    lengths = rows["length"].to_numpy()
    bins = sorted(
        pack_lengths(lengths[lengths > 0].tolist(), capacity, search_nodes), key=sum
    ) or [()]
    bins[0] += (0,) * int((lengths == 0).sum())

    item_counts = np.array([len(items) for items in bins])
    bin_loads = np.array([sum(items) for items in bins])
    needs_repack = (bin_loads < capacity) & (
        np.cumsum(item_counts) <= reopened_share * len(rows)
    )
    slot_lengths = np.concatenate(bins)
    slot_to_bin = np.repeat(np.arange(len(bins)), item_counts)
    offsets = (
        lengths_to_offsets(slot_lengths)[:-1]
        - lengths_to_offsets(bin_loads)[slot_to_bin]
    )
    # Assign the k-th shortest chunk to the k-th shortest slot.
    slot_indices = np.argsort(slot_lengths, kind="stable")
    return pa.table(
        {
            **{name: rows[name] for name in ("item", "length", "tie")},
            "sequence_id": (rows["group"][0].as_py() << 32) + slot_to_bin[slot_indices],
            "offset": offsets[slot_indices],
            "reopened": needs_repack[slot_to_bin[slot_indices]],
        }
    )
