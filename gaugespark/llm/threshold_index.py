"""An inverted index of query vectors with per-query thresholds, based on L2AP (Anastasiu and Karypis, ICDE 2014).

Dimensions are sorted by descending weight, and only a prefix of each query is indexed: once the norm of its remaining
suffix times the maximum row norm is below its threshold, no row can reach the threshold on that suffix alone. Probing
accumulates partial scores from the postings and prunes a pair if the product of the two suffix norms cannot bring its
score into range. The remaining candidates are scored exactly with integer arithmetic.

Each posting list covers a band of dimensions, so scores for dense vectors are accumulated by matrix multiplication.
"""

from __future__ import annotations

import numpy as np

_BAND, _MOST_BANDS = 8, 16

# Bounds are computed in float32, so they are widened by this fraction of the maximum score per dimension.
_ROUNDING_TOLERANCE = 4 * float(np.finfo(np.float32).eps)

# Number of vector components gathered per batch for exact scoring.
_GATHER_BATCH_SIZE = 1 << 20


class ThresholdIndex:
    """An index of integer ``queries``, each matching the rows whose inner product with it is in [``low``, ``high``].

    The norm of a probed row must not exceed ``max_norm``.
    """

    def __init__(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, max_norm: float
    ) -> None:
        n_dims = queries.shape[1]
        self._queries = queries
        self._low = low
        self._high = high
        self._row_scale = max(max_norm, 1.0)
        norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1.0)
        unit_queries = (queries / norms[:, None]).astype(np.float32)
        self._dimensions = np.argsort(
            -np.square(unit_queries).sum(axis=0), kind="stable"
        )
        self._starts = np.arange(0, n_dims, max(_BAND, -(-n_dims // _MOST_BANDS)))

        # Normalised scores are at most 1.
        tolerance = _ROUNDING_TOLERANCE * (n_dims + 8)
        lower_bound = low / (norms * self._row_scale) - tolerance
        upper_bound = high / (norms * self._row_scale) + tolerance
        suffix_norms = self._suffix_norms(unit_queries[:, self._dimensions])
        self.indexed_bands = (suffix_norms[:, :-1] >= lower_bound[:, None]).sum(axis=1)

        # Sort queries by descending indexed band count, so each band's postings are a prefix of the query list.
        self._order = np.argsort(-self.indexed_bands, kind="stable")
        self._depths = self.indexed_bands[self._order]
        self._floor, self._ceiling = (
            bound[self._order, None].astype(np.float32)
            for bound in (lower_bound, upper_bound)
        )
        self._omitted = suffix_norms[self._order, self._depths][:, None]
        bands = np.split(
            unit_queries[self._order][:, self._dimensions], self._starts[1:], axis=1
        )
        self._postings = [
            band[: np.count_nonzero(self._depths > band_idx)].copy()
            for band_idx, band in enumerate(bands)
        ]

    def candidates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of every pair that the bounds cannot prune."""
        scaled_rows = (rows[:, self._dimensions] / self._row_scale).astype(np.float32)
        n_indexed = len(self._postings[0])
        partial_scores = np.zeros((n_indexed, len(rows)), np.float32)
        for weights, band in zip(
            self._postings, np.split(scaled_rows, self._starts[1:], axis=1), strict=True
        ):
            partial_scores[: len(weights)] += weights @ band.T
        suffix_bound = (
            self._suffix_norms(scaled_rows).T[self._depths[:n_indexed]]
            * self._omitted[:n_indexed]
        )
        is_candidate = (partial_scores + suffix_bound >= self._floor[:n_indexed]) & (
            partial_scores - suffix_bound <= self._ceiling[:n_indexed]
        )
        query_idx, row_idx = np.nonzero(is_candidate)
        return self._order[query_idx], row_idx

    def probe(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and exact score of every pair whose score is in range."""
        query_idx, row_idx = self.candidates(rows)
        scores = np.empty(len(row_idx), np.int64)
        batch_size = max(_GATHER_BATCH_SIZE // rows.shape[1], 1)
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i",
                self._queries[query_idx[batch]],
                rows[row_idx[batch]],
                dtype=np.int64,
            )
        in_range = (self._low[query_idx] <= scores) & (scores <= self._high[query_idx])
        return query_idx[in_range], row_idx[in_range], scores[in_range]

    def _suffix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return the norm of each vector's suffix starting at every band, followed by a trailing 0."""
        squared_norms = np.add.reduceat(
            np.square(vectors, dtype=float), self._starts, axis=1
        )
        return np.sqrt(
            np.pad(squared_norms[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1)))
        ).astype(np.float32)
