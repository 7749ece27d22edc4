"""Tiled similarity join between query vectors and the table rows whose inner product with them is in a given range.

Rows are packed once into shards of bounded size. Each join hash-partitions the queries into blocks, and a task indexes
one block and probes it with one shard. A task emits only the top-k matches per query, so a skewed label, or a vector
shared by a third of the rows, cannot inflate the task or its output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bitwise_not,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugespark.llm.batches import apply_batch_udf
from gaugespark.llm.threshold_index import ThresholdIndex
from gaugespark.scaling.lineage import materialize_as_table

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "window", "vec_id", "score"), pa.int64())
)

# Batch sizes for indexed queries and probe rows, chosen so that the partial scores fit in the CPU cache.
_INDEXED, _PROBING = 256, 1_024

# Minimum rows per shard when splitting a table further to use all cores.
_MIN_ROWS = 4_096


class VectorTable:
    """A materialised table of non-null ``vec_id``, ``label`` and integer ``vector`` columns.

    Each row shard or query block holds at most about ``tile_values`` vector components. Shorter vectors are
    zero-padded, and scores must fit in 64 bits.
    """

    def __init__(self, vectors: DataFrame, tile_values: int) -> None:
        materialized = materialize_as_table(vectors)
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
        magnitude = greatest(array_max("vector"), bitwise_not(array_min("vector")))
        stats = materialized.agg(
            count("*"), F.max(size("vector")), F.max(norm), F.max(magnitude)
        )
        n_rows, n_dims, max_norm, max_magnitude = stats.first()
        self.greatest_norm, n_dims = max_norm or 0.0, n_dims or 1
        self._kind = dtype = np.min_scalar_type(-1 - (max_magnitude or 0))
        self._tile_rows = max(tile_values // n_dims, 1)
        parallelism = min(
            vectors.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_ROWS
        )
        self._shards = max(math.ceil(n_rows / self._tile_rows), parallelism, 1)
        packed = apply_batch_udf(
            lambda batch: _packed(batch, n_dims, dtype), pa.binary(), col("vector")
        )
        self.rows = materialize_as_table(
            materialized.select(
                "vec_id", "label", norm.alias("norm"), packed.alias("vector")
            )
        )

    def best_matches(
        self, queries: DataFrame, n_queries: int, same_label: bool, top_k: int
    ) -> DataFrame:
        """Return the ``top_k`` matches per query, score window and shard, excluding self-matches.

        ``queries`` holds ``n_queries`` of :attr:`rows`, plus ``windows``: an array of ``window`` number and ``low`` and
        ``high`` score. A query matches rows with its own label if ``same_label`` is set, and rows with any other label
        otherwise. The result has ``query_id``, ``window``, ``vec_id`` and ``score``.
        """
        n_blocks = math.ceil(n_queries / self._tile_rows)
        dtype = self._kind

        def assign_tiles(
            df: DataFrame, n_buckets: int, n_replicas: int, key_names: tuple[str, str]
        ) -> DataFrame:
            tile_keys = pmod(F.hash("vec_id"), lit(n_buckets)), explode(
                sequence(lit(0), lit(n_replicas - 1))
            )
            replicated = df.select(
                "*",
                *(
                    key.alias(name)
                    for key, name in zip(tile_keys, key_names, strict=True)
                ),
            )
            # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions.
            return replicated.repartition(2 * n_blocks * self._shards, "block", "shard")

        query_groups = assign_tiles(
            queries, n_blocks, self._shards, ("block", "shard")
        ).groupBy("block", "shard")
        row_groups = assign_tiles(
            self.rows, self._shards, n_blocks, ("shard", "block")
        ).groupBy("block", "shard")
        return query_groups.cogroup(row_groups).applyInArrow(
            lambda block, shard: _join_tile(block, shard, dtype, same_label, top_k),
            from_arrow_schema(_MATCH_SCHEMA),
        )


def _packed(vectors: pa.ListArray, n_dims: int, dtype: np.dtype) -> pa.Array:
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return pa.array(map(np.ndarray.tobytes, matrix), pa.binary())


def _unpack_vectors(
    rows: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.frombuffer(b"".join(rows["vector"].to_numpy()), dtype).reshape(
        len(rows), -1
    )
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix


def _join_tile(
    block: pa.Table, shard: pa.Table, dtype: np.dtype, same_label: bool, top_k: int
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        max_norm = shard["norm"].to_numpy().max()
        # Keep one extra copy because self-matches are excluded.
        rows = _limit_duplicate_vectors(shard, dtype, top_k + 1)
        for queries in _iter_query_batches(block.sort_by("label"), same_label):
            matches.append(
                _search_batch(queries, rows, dtype, max_norm, same_label, top_k)
            )
    return pa.Table.from_arrays(list(np.hstack(matches)), schema=_MATCH_SCHEMA)


def _limit_duplicate_vectors(
    shard: pa.Table, dtype: np.dtype, max_copies: int
) -> tuple[np.ndarray, ...]:
    """Sort rows by label and keep the ``max_copies`` lowest ids per (label, vector). No others can reach the top k."""
    sorted_shard = shard.sort_by(
        [(name, "ascending") for name in ("label", "vector", "vec_id")]
    )
    ids, labels, matrix = _unpack_vectors(sorted_shard, dtype)
    keep_mask = (
        _positions_within_runs(
            (labels[1:] != labels[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)
        )
        < max_copies
    )
    return ids[keep_mask], labels[keep_mask], matrix[keep_mask]


def _iter_query_batches(block: pa.Table, by_label: bool) -> Iterator[pa.Table]:
    starts = (
        np.unique(block["label"].to_numpy(), return_index=True)[1] if by_label else [0]
    )
    for start, end in pairwise([*starts, len(block)]):
        yield from (
            block[offset : min(offset + _INDEXED, end)]
            for offset in range(start, end, _INDEXED)
        )


def _search_batch(
    queries: pa.Table,
    rows: tuple[np.ndarray, ...],
    dtype: np.dtype,
    max_norm: float,
    same_label: bool,
    top_k: int,
) -> np.ndarray:
    """Return the matches for one batch of queries as the columns of ``_MATCH_SCHEMA``."""
    (ids, labels, matrix), (query_ids, query_labels, query_vectors) = (
        rows,
        _unpack_vectors(queries, dtype),
    )
    windows = queries["windows"].combine_chunks()
    window_ids, lows, highs = (
        windows.flatten().field(name).to_numpy() for name in ("window", "low", "high")
    )
    window_counts = windows.value_lengths().to_numpy()
    window_offsets = np.cumsum(window_counts) - window_counts
    score_bounds = np.minimum.reduceat(lows, window_offsets), np.maximum.reduceat(
        highs, window_offsets
    )
    index = ThresholdIndex(query_vectors, *score_bounds, max_norm)

    label_range = labels.searchsorted(query_labels[0]), labels.searchsorted(
        query_labels[0], "right"
    )
    start, end = label_range if same_label else (0, len(ids))
    top_hits = np.empty((3, 0), np.int64)
    for offset in range(start, end, _PROBING):
        query_idx, row_idx, scores = index.probe(
            matrix[offset : min(offset + _PROBING, end)]
        )
        row_idx += offset
        eligible = ((labels[row_idx] == query_labels[query_idx]) == same_label) & (
            ids[row_idx] != query_ids[query_idx]
        )
        hits = [top_hits]
        for position in range(window_counts.max()):
            window_idx = window_offsets[query_idx] + np.minimum(
                position, window_counts[query_idx] - 1
            )
            in_window = (
                eligible
                & (position < window_counts[query_idx])
                & (lows[window_idx] <= scores)
                & (scores <= highs[window_idx])
            )
            hits.append(
                np.stack(
                    [window_idx[in_window], ids[row_idx[in_window]], scores[in_window]]
                )
            )
        top_hits = _top_k_per_window(np.hstack(hits), top_k)
    return np.stack(
        [
            np.repeat(query_ids, window_counts)[top_hits[0]],
            window_ids[top_hits[0]],
            top_hits[1],
            top_hits[2],
        ]
    )


def _top_k_per_window(hits: np.ndarray, top_k: int) -> np.ndarray:
    """Keep the ``top_k`` (window, id, score) hits per window, ordered by score descending, then id ascending."""
    windows, ids, scores = hits
    ranked = hits[:, np.lexsort((ids, ~scores, windows))]
    return ranked[
        :, _positions_within_runs(ranked[0, 1:] != ranked[0, :-1])[: len(ids)] < top_k
    ]


def _positions_within_runs(differs_from_previous: np.ndarray) -> np.ndarray:
    indices = np.arange(len(differs_from_previous) + 1)
    return indices - np.maximum.accumulate(
        indices * np.concatenate([[True], differs_from_previous])
    )
