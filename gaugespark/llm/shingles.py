"""64-bit word shingle hashing and MinHash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted at a time, to bound memory use on long texts.
_BLOCK_SIZE = 1_024


def combine_hashes(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Combine equal-length columns of unsigned integers into one 64-bit hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        hashes = (hashes ^ values) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text yields a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with no words yields an empty array.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = np.sort(
        combine_hashes(
            [
                word_hashes[shift : shift + n_shingles]
                for shift in range(min(width, len(word_hashes)))
            ]
        )
    )
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def parity(shingles: np.ndarray) -> bytes:
    """Build a bitmap where each shingle flips one bit. Hamming distance lower-bounds the sets' symmetric difference.

    The length is a power of two that grows with the set. XORing the two halves gives the bitmap of half the length.
    """
    n_bits = 2 << max(len(shingles), 128).bit_length()
    return np.packbits(
        np.bincount((shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits) % 2
    ).tobytes()


def make_permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers. Each permutes the 32-bit integers well enough for pre-hashed values."""
    return np.array(
        [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(count)], np.uint32
    )


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the full 64-bit hash of the minimum shingle under each permutation. ``shingles`` must not be empty."""
    blocks = (
        shingles[start : start + _BLOCK_SIZE]
        for start in range(0, len(shingles), _BLOCK_SIZE)
    )
    block_minima = np.array(
        [
            block[np.outer(multipliers, block.astype(np.uint32)).argmin(axis=1)]
            for block in blocks
        ]
    )
    return block_minima[
        (block_minima.astype(np.uint32) * multipliers).argmin(axis=0),
        np.arange(len(multipliers)),
    ]
