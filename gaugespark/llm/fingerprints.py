"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark functions.

Each word shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang, "One Permutation
Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe order (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits of each bin are kept, and similarity
is corrected for random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gaugespark.functions import ColumnOrName, column
from gaugespark.llm.corpus import bind_once, sanitise_text

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4

# Number of probes for an empty bin before falling back to ranking all non-empty bins.
_NUM_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints. Only fingerprints built with the same parameters are comparable."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one of 1, 2, 4, 8 and 16"
            )

    def of(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as ``bins * bits / 4`` hexadecimal digits.

        Case and whitespace are normalised. A text shorter than a shingle is treated as one shingle, so null, empty
        and blank texts share a fingerprint that is dissimilar to all others.
        """
        minima = bind_once(self._sorted_hashes(text), self._bin_minima)
        return bind_once(bind_once(minima, self._densified), self._packed)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the shingle Jaccard similarity (0 to 1) from two fingerprints. Null if either is null."""
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def parse_word(fingerprint: ColumnOrName, index: Column) -> Column:
            return conv(
                substring(column(fingerprint), index * _WORD_DIGITS + 1, _WORD_DIGITS),
                16,
                10,
            ).cast("long")

        def count_mismatched_bins(xor_word: Column) -> Column:
            folded = reduce(
                lambda a, b: a.bitwiseOR(b),
                (shiftright(xor_word, shift) for shift in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        xor_words = transform(
            self._word_indexes(),
            lambda i: parse_word(left, i).bitwiseXOR(parse_word(right, i)),
        )
        num_mismatches = aggregate(
            xor_words,
            lit(0),
            lambda acc, xor_word: acc + count_mismatched_bins(xor_word),
        )
        similarity = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(
            similarity, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _word_indexes(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))

    def _bin_of(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _sorted_hashes(self, text: ColumnOrName) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            return transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
            )

        return sort_array(
            bind_once(
                array_remove(split(lower(sanitise_text(text)), r"\s+"), ""),
                hash_shingles,
            )
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. The input is sorted, so that is the first hash in the bin."""
        min_hashes = F.filter(
            hashes,
            lambda value, i: (i == 0)
            | (self._bin_of(value.bitwiseXOR(hashes[i - 1])) > 0),
        )
        return bind_once(
            min_hashes,
            lambda values: map_from_arrays(transform(values, self._bin_of), values),
        )

    def _densified(self, minima: Column) -> Column:
        """Return a hash for every bin, filling empty bins from non-empty ones.

        Probing for a non-empty bin can take an unbounded number of attempts. After ``_NUM_PROBES``, the remaining
        order is therefore given by a hash of the two bin ids, which picks a bin just as uniformly and consistently.
        """

        def get_fallback_hash(bin_id: Column) -> Column:
            ranked = transform(
                map_keys(minima),
                lambda other: struct(xxhash64(bin_id, other), other.alias("bin")),
            )
            return minima[array_min(ranked)["bin"]]

        def fill_empty_bins(sparse_bins: Column) -> Column:
            def probe_bins(bin_id: Column) -> list[Column]:
                return [
                    sparse_bins[self._bin_of(xxhash64(bin_id, lit(-1 - attempt)))]
                    for attempt in range(_NUM_PROBES)
                ]

            return transform(
                sparse_bins,
                lambda value, bin_id: coalesce(
                    value, *probe_bins(bin_id), get_fallback_hash(bin_id)
                ),
            )

        bin_ids = sequence(lit(0), lit(self.bins - 1))
        return bind_once(
            transform(bin_ids, lambda bin_id: try_element_at(minima, bin_id)),
            fill_empty_bins,
        )

    def _packed(self, hashes: Column) -> Column:
        """Pack the lowest bits of each bin into a hexadecimal string.

        Each value is first rehashed with its bin id; otherwise bins that copied the same hash would have correlated
        collisions.
        """
        bins_per_word = _WORD_BITS // self.bits

        def append_bin(word: Column, bin_id: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                xxhash64(hashes[bin_id], bin_id).bitwiseAND(2**self.bits - 1)
            )

        def encode_word(index: Column) -> Column:
            bin_ids = sequence(index * bins_per_word, (index + 1) * bins_per_word - 1)
            return lpad(
                F.hex(aggregate(bin_ids, lit(0).cast("long"), append_bin)),
                _WORD_DIGITS,
                "0",
            )

        return lower(array_join(transform(self._word_indexes(), encode_word), ""))


def add_fingerprints(
    docs: DataFrame, shape: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text`` of any length, without a shuffle.

    All rows are kept, including duplicates and rows with a null id. An existing ``fingerprint`` column is overwritten
    and other columns are preserved. Null and empty texts share one fingerprint, and empty input gives an empty result.
    """
    return docs.withColumn("fingerprint", shape.of("text"))
