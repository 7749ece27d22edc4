"""Bloom filter for pre-filtering a large table against a large key set without a shuffle.

The keys are hashed into a split block Bloom filter (Putze et al., 2007): a table of blocks in which each key sets one
bit in every word of a single block. At two bytes per key, it can be broadcast even when the keys are far too large to
be. There are no false negatives. There are a few false positives, and more once the broadcast limits cap the filter's
size, so it is followed by an exact join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from gaugespark.settings import BROADCAST_BYTES, BROADCAST_ROWS

_WORD_COLUMNS = [f"_word_{word_index}" for word_index in range(8)]
_KEYS_PER_BLOCK = 32
# Broadcast size of one block, including Spark's per-row overhead.
_BLOCK_BYTES = 128


class KeyBloomFilter:
    """A Bloom filter over the ``size`` rows of ``keys_df``, which must be materialized. All columns form the key."""

    def __init__(self, keys_df: DataFrame, size: int) -> None:
        spark = keys_df.sparkSession
        self._types = dict(keys_df.dtypes)
        max_blocks = min(
            BROADCAST_ROWS.of(spark), BROADCAST_BYTES.of(spark) // _BLOCK_BYTES
        )
        self._block = pmod(
            "_key_hash", lit(max(min(math.ceil(size / _KEYS_PER_BLOCK), max_blocks), 1))
        )
        # Shuffle the hashes before aggregating; otherwise every task would send a full set of partially filled blocks.
        hashes_by_block = (
            self._placed(keys_df)
            .select("_block", "_key_hash")
            .repartition("_block")
            .groupBy("_block")
        )
        self._blocks = hashes_by_block.agg(
            *(
                bit_or(_bit_mask(word_index)).alias(word_col)
                for word_index, word_col in enumerate(_WORD_COLUMNS)
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might match a key and rows that definitely do not."""
        if not self._types.items() <= set(df.dtypes):
            # Equal values of different types hash differently, so treat every row as a candidate.
            return df, df.limit(0)
        probed_df = self._placed(df).join(broadcast(self._blocks), "_block", "left")
        bit_checks = (
            col(word_col).bitwiseAND(_bit_mask(word_index)) != 0
            for word_index, word_col in enumerate(_WORD_COLUMNS)
        )
        might_match = reduce(and_, bit_checks).eqNullSafe(True)
        candidates_df, unmatched_df = (
            probed_df.filter(condition).drop("_key_hash", "_block", *_WORD_COLUMNS)
            for condition in (might_match, ~might_match)
        )
        return candidates_df, unmatched_df

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", xxhash64(*self._types)).withColumn(
            "_block", self._block
        )


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for the given word, selected by six of the upper bits of its hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(_key_hash, {58 - 6 * word_index}) & 63))"
    )
