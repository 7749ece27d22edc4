"""Byte-level BPE encoding and decoding, with merges vectorised over NumPy matrices.

Each text is pre-tokenised into pieces by a regex. Pieces missing from the worker's cache are packed into padded
matrices, one per length bucket. In each iteration, every row merges its leftmost lowest-ranked pair and is compacted.
Ranks are looked up in a hash table of token pairs, and finished rows are dropped. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugespark.llm.batches import unpack_token_ids, apply_batch_udf, share
from gaugespark.llm.corpus import sanitise_text
from gaugespark.llm.piece_cache import PieceCache
from gaugespark.llm.split_patterns import SplitPattern, compile_split_pattern

# The split pattern that the byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging takes one iteration per merge, each linear in the row width. Longer pieces are merged with a heap.
_MAX_MATRIX_WIDTH = 256
_MAX_MATRIX_CELLS = 1 << 17

# Larger batches have a lower proportion of distinct pieces to encode.
_ENCODE_BATCH_BYTES = 1 << 20
_PIECE_CACHE_SIZE = 160_000

_NO_MERGE = np.iinfo(np.int32).max
_PAD = _NO_MERGE - 1
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a rank file. Each line has a base64 token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without special tokens.

    Null and empty texts produce an empty list. Texts and pieces may be of any length. All rows are preserved,
    including duplicates and rows without an id, as are all columns except an existing ``ids``, which is replaced.
    Empty input produces empty output.
    """
    encoder = share(
        docs_df.sparkSession, _Encoder(ranks, compile_split_pattern(pattern))
    )
    ids = apply_batch_udf(
        lambda texts: encoder.value.encode(texts),
        pa.list_(pa.int32()),
        sanitise_text(),
        _ENCODE_BATCH_BYTES,
    )
    return docs_df.withColumn("ids", ids)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the bytes of the tokens in ``ids``, replacing any column of that name.

    The result is null if the list is null or contains a null or out-of-vocabulary id. All rows and all other columns
    are preserved, and empty input produces empty output.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    vocab_size = max(tokens_by_id) + 1
    vocab = share(
        encoded_df.sparkSession,
        pa.array(map(tokens_by_id.get, range(vocab_size)), pa.binary()),
    )

    def join_tokens(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocab_size)), ids, None
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, vocab.value.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    return encoded_df.withColumn(
        "decoded", apply_batch_udf(join_tokens, pa.binary(), col("ids"))
    )


class _MergeHashTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self.bits = len(merges).bit_length() + 2
        self.keys = np.full(1 << self.bits, _EMPTY_SLOT, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_MERGE, np.int32)
        initial_slots = self._home(np.array(list(merges), np.int64)).tolist()
        for (key, rank), slot in zip(merges.items(), initial_slots):
            while self.keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ranks[slot] = key, rank

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_MERGE``, using vectorised linear probing."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        unresolved = np.arange(len(keys))
        while len(unresolved):
            slot_keys = self.keys[slots[unresolved]]
            unresolved = unresolved[
                (slot_keys != keys[unresolved]) & (slot_keys != _EMPTY_SLOT)
            ]
            slots[unresolved] = (slots[unresolved] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


class _Encoder:
    """A BPE encoder with a precomputed merge table. Each worker's copy caches the pieces it has encoded."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: SplitPattern) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.pairs = _MergeHashTable(ranks)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], "<i4")
        self.pieces = PieceCache(_PIECE_CACHE_SIZE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return unpack_token_ids(
            self.pieces.encode(
                self.pattern.split(texts), self._encode_pieces
            ).to_pylist()
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids, buckets = {}, defaultdict(list)
        for piece in pieces:
            if piece in self.ranks:
                packed_ids[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > _MAX_MATRIX_WIDTH:
                packed_ids[piece] = self._merge_long(piece)
            else:
                buckets[1 << (len(piece) - 1).bit_length()].append(piece)
        for width, bucket in buckets.items():
            for batch in batched(bucket, _MAX_MATRIX_CELLS // width):
                packed_ids.update(self._merge_matrix(batch, width))
        return [packed_ids[piece] for piece in pieces]

    def _merge_matrix(
        self, pieces: Sequence[bytes], width: int
    ) -> Iterator[tuple[bytes, bytes]]:
        """Encode pieces of at most ``width`` bytes, yielding each piece with its packed token ids."""
        lengths = np.array([len(piece) for piece in pieces])
        # A padding column on either side gives every token two neighbours.
        tokens = np.full((len(pieces), width + 2), _PAD, "<i4")
        tokens[:, 1:-1][np.arange(width) < lengths[:, None]] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        ranks = self.pairs.rank_of(tokens[:, :-1], tokens[:, 1:])
        piece_indices = np.arange(len(pieces))
        while len(piece_indices):
            merged_ids = ranks.min(axis=1)
            done = merged_ids == _NO_MERGE
            done_bytes = tokens[done, 1:].tobytes()
            row_bytes = 4 * ranks.shape[1]
            for row, (piece_index, length) in enumerate(
                zip(piece_indices[done].tolist(), lengths[done].tolist())
            ):
                yield pieces[piece_index], done_bytes[
                    row * row_bytes : row * row_bytes + 4 * length
                ]
            tokens = tokens[~done]
            ranks = ranks[~done]
            merged_ids = merged_ids[~done]
            piece_indices = piece_indices[~done]
            lengths = lengths[~done] - 1
            rows = np.arange(len(piece_indices))
            merge_pos = ranks.argmin(axis=1)
            tokens = _drop_column_per_row(tokens, merge_pos)
            ranks = _drop_column_per_row(ranks, merge_pos)
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self.pairs.rank_of(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self.pairs.rank_of(
                merged_ids, tokens[rows, merge_pos + 1]
            )

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one long piece in O(n log n) using a heap, with the same merge order as :meth:`_merge_matrix`."""
        size = len(piece)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = token_end[token_end[start]]
            if end <= size and (rank := self.ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_end[start]
            if middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        ids = [
            self.ranks[piece[start:end]]
            for start, end in enumerate(token_end[:size])
            if end
        ]
        return np.array(ids, "<i4").tobytes()


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Drop the given column from each row, shifting the remaining values left."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )
