"""Load a BPE vocabulary from a ``tokenizer.json`` file and apply its merge rules."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tideline.errors import ConfigurationError
from tideline.llm.batches import lengths_to_offsets

# Tokenizer pipeline steps, as serialized in tokenizer.json.
WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

WORD_END = 256
MAX_MATRIX_ROW_LENGTH = 48


@dataclass(frozen=True, eq=False)
class Merges:
    """BPE merge rules in rank order. A pair without a rule gets the sentinel rank ``len(pairs)``."""

    pairs: pd.Index
    results: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_ranks = self.pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.int32)
        pair_ranks[pair_ranks < 0] = len(self.pairs)
        return pair_ranks.reshape(left.shape)

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-rank pair in each fragment until no rule applies. Returns ids and offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(ids), -1, np.int32)
        counts = np.zeros(len(starts), np.int64)

        def write_tokens(fragments: np.ndarray, tokens: np.ndarray) -> None:
            merged[starts[fragments, None] + np.arange(tokens.shape[1])] = tokens
            counts[fragments] = tokens.shape[1]

        long_fragments = np.flatnonzero(lengths > MAX_MATRIX_ROW_LENGTH)
        rank_by_pair = (
            dict(zip(self.pairs.tolist(), range(len(self.pairs))))
            if len(long_fragments)
            else {}
        )
        for fragment in long_fragments:
            tokens = self._merge_by_heap(
                ids[offsets[fragment] : offsets[fragment + 1]].tolist(), rank_by_pair
            )
            write_tokens(np.array([fragment]), np.array([tokens]))

        # Batch equal-length fragments into a matrix. After one merge per row, the rows join the next narrower batch.
        max_width = min(lengths.max(initial=1), MAX_MATRIX_ROW_LENGTH)
        active, tokens, ranks = (
            np.empty(0, int),
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width), np.int32),
        )
        for width in range(max_width, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_idx, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, len(self.pairs), np.int32)
            new_ranks[:, :-1] = self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active, tokens, ranks = map(
                np.concatenate,
                zip((active, tokens, ranks), (new_idx, new_tokens, new_ranks)),
            )
            best_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_idx)), best_idx] < len(self.pairs)
            write_tokens(active[~can_merge], tokens[~can_merge])
            active = active[can_merge]
            tokens, ranks = self._merge_at(
                tokens[can_merge], ranks[can_merge], best_idx[can_merge]
            )
        return merged[merged >= 0], lengths_to_offsets(counts)

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row. ``ranks[i, j]`` is the rank of the pair starting at ``tokens[i, j]``."""
        rows, width = tokens.shape
        tokens = tokens.ravel()
        ranks = ranks.ravel()
        idx = np.arange(rows) * width + columns
        tokens[idx], ranks[idx] = self.results[ranks[idx]], len(self.pairs)
        idx_with_prev = idx[columns > 0]
        idx_with_next = idx[columns < width - 2]
        ranks[idx_with_prev - 1] = self.ranks(
            tokens[idx_with_prev - 1], tokens[idx_with_prev]
        )
        ranks[idx_with_next] = self.ranks(
            tokens[idx_with_next], tokens[idx_with_next + 2]
        )
        return np.delete(tokens, idx + 1).reshape(rows, width - 1), np.delete(
            ranks, idx + 1
        ).reshape(rows, width - 1)

    def _merge_by_heap(
        self, tokens: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        """Apply merges to one long fragment in O(n log n). The sentinel -1 marks removed tokens and both ends."""
        tokens = [-1, *tokens, -1]
        prev_idx = list(range(-1, len(tokens)))
        next_idx = list(range(1, len(tokens) + 1))
        heap = []

        def rank_at(idx: int) -> int | None:
            return rank_by_pair.get(tokens[idx] << 32 | tokens[next_idx[idx]])

        def push_pair(idx: int) -> None:
            if (rank := rank_at(idx)) is not None:
                heapq.heappush(heap, rank << 32 | idx)

        for idx in range(len(tokens) - 1):
            push_pair(idx)
        while heap:
            rank, idx = divmod(heapq.heappop(heap), 1 << 32)
            if rank == rank_at(idx):
                right_idx = next_idx[idx]
                tokens[idx], tokens[right_idx] = int(self.results[rank]), -1
                next_idx[idx], prev_idx[next_idx[right_idx]] = next_idx[right_idx], idx
                push_pair(prev_idx[idx])
                push_pair(idx)
        return [token for token in tokens if token >= 0]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Data loaded from a tokenizer file. It is serialized with the tasks, so only the driver needs the file.

    ``joinable[a << 8 | b]`` is true if any token contains byte a followed by byte b. ``symbol_ids`` maps
    each byte to its token id, with the end-of-word variants starting at offset ``WORD_END``.
    """

    merges: Merges
    joinable: np.ndarray
    symbol_ids: np.ndarray
    added_tokens: dict[bytes, int]
    lowercases: bool
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE tokenizer, ignoring its truncation, padding and post-processing.

        Raises :class:`ConfigurationError` if the file has unsupported options that would change the token ids.
        """
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        alphabet = _byte_alphabet()
        to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        raw = {
            token: token.translate(to_byte).encode("latin-1")
            for token in ids
            if token.encode() not in added_tokens
        }
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                left << 8 | right
                for token in raw.values()
                for left, right in zip(token, token[1:])
            ]
        ] = True

        id_to_bytes = {
            ids[token]: value if spec["decoder"] else token.encode()
            for token, value in raw.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
        return cls(
            merges=Merges(
                pd.Index(
                    [ids[left] << 32 | ids[right] for left, right in rules],
                    dtype="int64",
                ),
                np.array([ids[left + right] for left, right in rules], np.int32),
            ),
            joinable=joinable,
            symbol_ids=np.array(
                [ids[char + end] for end in ("", suffix) for char in alphabet], np.int32
            ),
            added_tokens=added_tokens,
            lowercases=LOWERCASE_NORMALIZER
            in _steps(spec["normalizer"], "normalizers"),
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
            spellings=pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            separator=b"" if spec["decoder"] else b" ",
        )


def _check_supported(spec: dict) -> None:
    """Validate that the tokenizer uses plain BPE merges and the byte-level regex or ``WORD_SPLIT_PRETOKENIZER``."""
    model = spec["model"]
    normalizers = _steps(spec["normalizer"], "normalizers")
    splitters = _steps(spec["pre_tokenizer"], "pretokenizers")
    byte_level = splitters.pop() if splitters else {}
    drops_spaces = splitters == [WORD_SPLIT_PRETOKENIZER]
    is_known_split = (drops_spaces or not splitters) and byte_level.get(
        "use_regex", True
    ) != drops_spaces
    known_normalizers = [
        {"type": "NFC"},
        LOWERCASE_NORMALIZER,
        *[WHITESPACE_NORMALIZER] * drops_spaces,
    ]

    def is_literal(token: dict) -> bool:
        has_options = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and normalizers)
        )
        return not has_options and not any(map(str.isspace, token["content"]))

    supported = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
        "pre_tokenizer": is_known_split
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"],
        "normalizer": all(step in known_normalizers for step in normalizers),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": all(map(is_literal, spec["added_tokens"])),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ConfigurationError(
            f"the tokenizer file has unsupported settings in: {', '.join(unsupported)}"
        )


def _steps(section: dict | None, key: str) -> list[dict]:
    return list(section.get(key, [section])) if section else []


def _byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table. Visible characters map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
