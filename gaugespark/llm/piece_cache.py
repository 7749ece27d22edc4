"""A cache that encodes each distinct piece of text once, for tokenizers that encode pieces independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer pieces are not cached: they rarely repeat and would make memory usage unpredictable.
_MAX_PIECE_LENGTH = 64


class PieceCache:
    """Caches the packed token ids of up to ``capacity`` pieces.

    On overflow, the newest entries are evicted down to half capacity, since frequent pieces tend to be seen early.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.known: dict[bytes, bytes] = {}

    def encode(
        self,
        piece_lists: pa.ListArray,
        encode_misses: Callable[[list[bytes]], Sequence[bytes]],
    ) -> pa.BinaryArray:
        """Return the concatenated token ids for each piece list. Cache misses go to ``encode_misses`` in one batch."""
        dict_encoded = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.known.get, distinct_pieces)), pa.binary())
        if misses := distinct_pieces[
            ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist():
            packed_ids = encode_misses(misses)
            ids = pc.replace_with_mask(
                ids, ids.is_null(), pa.array(packed_ids, pa.binary())
            )
            self.known.update(
                entry
                for entry in zip(misses, packed_ids)
                if len(entry[0]) <= _MAX_PIECE_LENGTH
            )
        if len(self.known) > self.capacity:
            for _ in range(len(self.known) - self.capacity // 2):
                self.known.popitem()
        offsets = piece_lists.offsets.to_numpy()
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.int32(offsets - offsets[0]), ids.take(dict_encoded.indices)
            ),
            b"",
        )
