"""Byte-level byte-pair encoding (BPE) and decoding using a token ranks file.

Each task pre-tokenizes its texts with the vocabulary's pattern and encodes each distinct piece once.
Pieces of similar length are padded into one matrix of token ids. At each step, every row merges its
leftmost lowest-ranked pair and shifts the following tokens left, until no mergeable pairs remain.
"""

from __future__ import annotations

import base64
import heapq
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.columns import as_column
from pawledger.llm.arrays import (
    TOKENIZED_SLICE_BYTES,
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from pawledger.llm.columns import Converter, convert_in_slices, sanitize_text
from pawledger.llm.tokenizing import ID_TYPE

# The published GPT-2 pre-tokenization pattern, used to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in row width, so longer pieces use an equivalent heap-based algorithm.
MAX_MATRIX_WIDTH = 1_024

_NO_MERGE = np.iinfo(np.int32).max
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class BytePairCodec:
    """A BPE tokenizer exposed as Spark column functions. Each line of the ranks file is a Base64 token and its rank."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        lines = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._pattern = pattern
        self._tables = spark.sparkContext.broadcast(build_merge_tables(ranks))
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special-token handling. Null or empty text yields no ids."""
        pattern, tables = self._pattern, self._tables

        def make_encoder() -> Converter:
            return lambda texts: encode_texts(
                texts, pattern, BytePairMerger(*tables.value)
            )

        return convert_in_slices(
            sanitize_text(text), make_encoder, "binary", TOKENIZED_SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input and out-of-vocabulary ids decode to empty bytes."""
        tokens = self._tokens

        def decode_batch(sequences: pa.Array) -> pa.Array:
            flat_ids, counts = flatten_binary(sequences, ID_TYPE)
            token_bytes, lengths = flatten_binary(
                tokens.value.take(np.minimum(flat_ids, len(tokens.value) - 1))
            )
            return binary_array(token_bytes, row_sums(lengths, counts))

        return convert_in_slices(
            as_column(ids), lambda: decode_batch, "binary", TOKENIZED_SLICE_BYTES
        )


def build_merge_tables(
    ranks: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a byte-to-id lookup and a linear-probing hash table that maps token id pairs to merged ids."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    size = 4 << len(merges).bit_length()
    pairs = np.zeros(size, np.uint64)
    merged_ids = np.full(size, _NO_MERGE, np.int32)
    for (pair, rank), slot in zip(
        merges.items(), _hash_to_slots(np.array(list(merges), np.uint64), size).tolist()
    ):
        while merged_ids[slot] != _NO_MERGE:
            slot = (slot + 1) % size
        pairs[slot], merged_ids[slot] = pair, rank
    return (
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pairs,
        merged_ids,
    )


def encode_texts(
    texts: pa.Array, pattern: str, merger: BytePairMerger
) -> pa.BinaryArray:
    """Encode each text as token ids, applying BPE merges to each match of `pattern` independently."""
    pretokenize = regex.compile(pattern).findall
    pieces = [pretokenize(text, concurrent=False) for text in texts.to_pylist()]
    counts = np.array([len(text_pieces) for text_pieces in pieces], np.int64)
    pieces = pa.array(
        list(chain.from_iterable(pieces)), pa.large_string()
    ).dictionary_encode()
    ids, lengths = flatten_binary(
        merger.merge(pieces.dictionary).take(pieces.indices), ID_TYPE
    )
    return binary_array(ids, row_sums(lengths, counts))


class BytePairMerger:
    """Applies the merges from `build_merge_tables` to byte strings."""

    def __init__(self, byte_ids: np.ndarray, pairs: np.ndarray, merged_ids: np.ndarray):
        self._byte_ids = byte_ids
        self._pairs = pairs
        self._merged = merged_ids

    def merge(self, pieces: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each piece. They are written in place to one flat array, which is then compacted."""
        piece_bytes, lengths = flatten_binary(pieces)
        ids = self._byte_ids[piece_bytes]
        starts = lengths_to_offsets(lengths)[:-1]
        counts = lengths.copy()
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width + 1), _NO_MERGE, np.int32)
            matrix[np.arange(width + 1) < lengths[bucket, None]] = ids[
                concat_ranges(starts[bucket], lengths[bucket])
            ]
            matrix = self._merge_rows(matrix)
            counts[bucket] = (matrix != _NO_MERGE).sum(axis=1)
            ids[concat_ranges(starts[bucket], counts[bucket])] = matrix[
                matrix != _NO_MERGE
            ]
        for piece_index in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            piece_ids = ids[starts[piece_index] :][: lengths[piece_index]]
            merged_ids = self._merge_long(piece_ids)
            piece_ids[: len(merged_ids)], counts[piece_index] = merged_ids, len(
                merged_ids
            )
        return binary_array(ids[concat_ranges(starts, counts)].astype(ID_TYPE), counts)

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply merges to a right-padded matrix. `ranks[r, c]` is the rank of the pair starting at row r, column c."""
        result, rows = np.full_like(tokens, _NO_MERGE), np.arange(len(tokens))
        ranks = self._rank_of(tokens.ravel(), np.roll(tokens, -1).ravel()).reshape(
            tokens.shape
        )
        while True:
            column = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), column]
            active = min_rank != _NO_MERGE
            result[rows[~active], : tokens.shape[1]] = tokens[~active]
            if not active.any():
                return result
            tokens, ranks, rows, column, min_rank = (
                arr[active] for arr in (tokens, ranks, rows, column, min_rank)
            )

            shift_mask = np.arange(tokens.shape[1] - 1) > column[:, None]
            tokens, ranks = (
                np.where(shift_mask, arr[:, 1:], arr[:, :-1]) for arr in (tokens, ranks)
            )
            row = np.arange(len(rows))
            tokens[row, column] = min_rank
            ranks[row, column] = self._rank_of(min_rank, tokens[row, column + 1])
            # For the first column, index -1 wraps around to the padding, which never merges.
            ranks[row, column - 1] = self._rank_of(tokens[row, column - 1], min_rank)

    def _merge_long(self, piece_ids: np.ndarray) -> list[int]:
        """Merge one piece using a linked list and a heap. A heap entry is stale if the pair at its position changed."""
        tokens = [*piece_ids.tolist(), _NO_MERGE]
        end = len(piece_ids)
        ranks = [
            *self._rank_of(piece_ids[:-1], piece_ids[1:]).tolist(),
            _NO_MERGE,
            _NO_MERGE,
        ]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                rank,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = tokens[left], tokens[right]
                if pair not in rank_cache:
                    rank_cache[pair] = self._rank_of(
                        np.array(pair[:1]), np.array(pair[1:])
                    ).item()
                ranks[left] = rank_cache[pair]
                if ranks[left] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token != _NO_MERGE]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = _hash_to_slots(keys, len(self._pairs))
        probing = np.flatnonzero(
            (self._pairs[slots] != keys) & (self._merged[slots] != _NO_MERGE)
        )
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) % len(self._pairs)
            probing = probing[
                (self._pairs[next_slots] != keys[probing])
                & (self._merged[next_slots] != _NO_MERGE)
            ]
        return self._merged[slots]


def _hash_to_slots(pairs: np.ndarray, size: int) -> np.ndarray:
    """Map pairs to hash table slots using multiplicative hashing. `size` must be a power of two."""
    return (
        pairs * np.uint64(_GOLDEN_RATIO) >> np.uint64(65 - size.bit_length())
    ).astype(np.int64)
