"""Candidate pair generation for similar documents using an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the documents by a sequence of their MinHash values, so neighbours in a tree have the longest common
prefix. A *region* is an LSH bucket: the documents that share the first ``root_depth`` values. The search depth depends
on the size of the region:

- In a *sparse* region the search stays at the root depth, and a document's candidates are all those preceding it.
- In a *dense* region, the candidates are the preceding ``branch_size`` documents in tree order. This window fully
  covers any branch of at most that size, so the depth adapts to the size of each branch. A parity bitmap of each
  shingle set prunes neighbours that cannot meet the similarity threshold before any pair is emitted as a row.

The cost is therefore linear in the number of documents, even when many of them share a template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugespark.functions import div
from gaugespark.llm.shingles import combine_hashes
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.scaling.ranks import with_row_numbers

# Below its region, a document's path has 32 more levels of two bits each.
_PATH_LEVELS, _LEVEL_BITS = 32, 2
_LEVEL_SHIFTS = _LEVEL_BITS * np.arange(_PATH_LEVELS, dtype=np.uint64)[::-1, None]

# Branches per block when filtering the sorted leaves, and partners per cell when verifying a document's candidates.
_BLOCK_BRANCHES, _CELL_PARTNERS = 8, 32

# Number of 64-bit bitmap words compared per batch.
_COMPARISON_BATCH_WORDS = 1 << 19

_EXCLUDED_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. A region with more than ``sparse_size`` documents is dense."""

    trees: int
    root_depth: int = 5
    sparse_size: int = 16
    branch_size: int = 512

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 1e-7
    ) -> ForestConfig:
        """Use the fewest trees that keep the chance of such a pair sharing no region within ``false_negative_rate``."""
        tree_miss_rate = max(1 - similarity**cls.root_depth, false_negative_rate)
        return cls(math.ceil(math.log(false_negative_rate) / math.log(tree_miss_rate)))

    @property
    def signature_length(self) -> int:
        return self.trees * self.root_depth

    def regions(self, signature: np.ndarray) -> np.ndarray:
        """Return a document's region id in each tree. Ids are unique across trees."""
        return combine_hashes(
            [
                np.arange(self.trees, dtype=np.uint64),
                *signature.reshape(self.trees, -1).T,
            ]
        ).view(np.int64)

    def paths(self, signature: np.ndarray) -> np.ndarray:
        """Return a document's path below its region in each tree, built from MinHash values sampled for that tree."""
        sampled_indices = combine_hashes(
            np.indices((_PATH_LEVELS, self.trees), np.uint64).reshape(2, -1) + 1
        ) % len(signature)
        labels = signature[sampled_indices].reshape(
            _PATH_LEVELS, -1
        ) >> _LEVEL_SHIFTS & np.uint64(2**_LEVEL_BITS - 1)
        return (labels << _LEVEL_SHIFTS).sum(axis=0).view(np.int64)


class Candidates(NamedTuple):
    """The result of a candidate search.

    ``pairs`` has a ``doc_id``, a short array of ``partners``, and a ``cell`` grouping key shared with a bounded
    number of similar documents. ``unsettled`` has each ``doc_id`` that may have more candidate pairs.
    """

    pairs: DataFrame
    unsettled: DataFrame


def search_sparse_regions(doc_regions: DataFrame, forest: ForestConfig) -> Candidates:
    """Given distinct documents and their ``regions``, find all candidates for those not in any dense region.

    Unsettled documents are returned with a ``shared`` column listing the regions they share with another document.
    """
    leaves = doc_regions.select("doc_id", explode("regions").alias("region"))
    region_sizes = (
        leaves.groupBy("region").agg(count("*").alias("size")).filter("size > 1")
    )
    is_dense = col("size") > forest.sparse_size
    # Give each leaf in a dense region its own window partition, so that partition sizes stay bounded.
    region_window = Window.partitionBy("region", when(is_dense, col("doc_id"))).orderBy(
        "doc_id"
    )
    members = materialize_as_table(
        join_lookup(leaves, region_sizes, ["region"])
        .withColumn(
            "before",
            collect_list("doc_id").over(
                region_window.rowsBetween(-forest.sparse_size, -1)
            ),
        )
        .groupBy("doc_id")
        .agg(
            array_distinct(flatten(collect_list("before"))).alias("partners"),
            F.max(is_dense).alias("crowded"),
            collect_list("region").alias("shared"),
        )
    )
    sparse_docs = members.filter("NOT crowded AND size(partners) > 0")
    # Key cells by the lowest partner id. It has few neighbours in sparse regions, so cells stay small.
    pairs = sparse_docs.select(
        xxhash64(array_min("partners")).alias("cell"), "doc_id", "partners"
    )
    unsettled_ids = members.filter("crowded").select(
        explode(array_append("partners", col("doc_id"))).alias("doc_id")
    )
    return Candidates(
        pairs,
        members.select("doc_id", "shared").join(unsettled_ids, "doc_id", "left_semi"),
    )


class DenseRegionIndex:
    """An LSH forest index that is sorted once and searched repeatedly as connected components merge.

    ``sketches`` has one row per ``doc_id`` and distinct shingle set, with a ``key`` identifying that combination and
    the set's ``size``, ``parity``, ``regions`` and ``paths``. Only the regions in ``shared`` are searched.
    """

    def __init__(self, sketches: DataFrame, forest: ForestConfig, percent: int) -> None:
        self._sets = sketches.select("key", "doc_id", "size", "parity")
        self._reach = forest.branch_size
        self._percent = percent
        leaves_expr = (
            "transform(regions, (region, tree) -> struct(tree, region, paths[tree]))"
        )
        leaves = sketches.selectExpr(
            "key",
            f"inline(filter({leaves_expr}, (_, tree) -> array_contains(shared, regions[tree]))) (tree, region, path)",
        )
        sorted_leaves = with_row_numbers(
            materialize_as_table(leaves), [], ["tree", "region", "path", "key"]
        )
        own_block, last_block = (
            div(col("row_no") + offset, _BLOCK_BRANCHES * self._reach)
            for offset in (0, self._reach)
        )
        blocks = explode(sequence(own_block, last_block)).alias("block")
        self._leaves = materialize_as_table(
            sorted_leaves.select(
                "key", "tree", "region", "row_no", own_block.alias("own"), blocks
            )
        )

    def search(
        self, roots: DataFrame, unsettled: DataFrame | None, num_trees: int, top_k: int
    ) -> Candidates:
        """Find candidate pairs of neighbours from different components in the first ``num_trees`` trees.

        ``roots`` maps each non-root ``doc_id`` to the ``root`` of its component. A pair is assigned to the document in
        the smaller component, or to the higher id on a tie, and each document keeps its ``top_k`` nearest partners.
        Every pair includes an ``unsettled`` document. If ``unsettled`` is None, all documents count as unsettled.
        """
        with_roots = self._sets.join(roots, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
        with_counts = join_lookup(
            with_roots,
            roots.groupBy("root").agg(count("*").alias("followers")),
            ["root"],
            "left",
        )
        if unsettled is None:
            flagged = with_counts.withColumn("is_open", lit(True))
        else:
            flagged = with_counts.join(
                unsettled.withColumn("is_open", lit(True)), "doc_id", "left"
            )
        sets = flagged.fillna({"followers": 0, "is_open": False})
        leaves = join_lookup(
            self._open_leaves(unsettled).filter(col("tree") < num_trees), sets, ["key"]
        )
        # Blocks are small but CPU-heavy, so set the partition count explicitly to stop AQE from coalescing them.
        num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = leaves.repartition(num_partitions, "block").groupBy("block")
        window_size = self._reach
        percent = self._percent
        neighbours = blocks.applyInArrow(
            lambda block: _find_block_candidates(
                block, window_size, percent, top_k + 1
            ),
            "doc_id long, distance long, partner long",
        )
        sorted_partners = array_distinct(
            sort_array(collect_set(struct("distance", "partner")))["partner"]
        )
        ranked = materialize_as_table(
            neighbours.groupBy("doc_id").agg(sorted_partners.alias("closest"))
        )
        top_partners = F.slice("closest", 1, top_k)
        batches = ranked.withColumn(
            "lot", explode(sequence(lit(1), F.size(top_partners), lit(_CELL_PARTNERS)))
        )
        partners = F.slice(top_partners, col("lot"), _CELL_PARTNERS).alias("partners")
        pairs = batches.select(
            xxhash64("doc_id", "lot").alias("cell"), "doc_id", partners
        )
        return Candidates(
            pairs, ranked.filter(F.size("closest") > top_k).select("doc_id")
        )

    def _open_leaves(self, unsettled: DataFrame | None) -> DataFrame:
        """Return the leaves of all regions that contain an unsettled document."""
        if unsettled is None:
            return self._leaves
        keys = self._sets.join(unsettled, "doc_id", "left_semi").select("key")
        regions = (
            self._leaves.join(keys, "key", "left_semi").select("region").distinct()
        )
        return join_lookup(self._leaves, regions, ["region"], "left_semi")


class _LeafColumns(NamedTuple):
    """Column arrays for a contiguous range of leaves."""

    doc_id: np.ndarray
    root: np.ndarray
    followers: np.ndarray
    is_open: np.ndarray
    size: np.ndarray
    parity: np.ndarray


def _find_block_candidates(
    block: pa.Table, window_size: int, percent: int, top_k: int
) -> pa.Table:
    """Return each document's nearest partners in a block's regions. The leading leaves overlap the previous block."""
    block = block.sort_by("row_no")
    regions = block["region"].to_numpy()
    leaves = _LeafColumns(*(block[name].to_numpy() for name in _LeafColumns._fields))
    overlap = np.count_nonzero(block["own"].to_numpy() != block["block"].to_numpy())
    candidates = [np.empty((3, 0), np.int64)]
    for start, end in pairwise(
        [0, *np.flatnonzero(regions[1:] != regions[:-1]) + 1, len(block)]
    ):
        members = _LeafColumns(*(column[start:end] for column in leaves))
        if (
            end > overlap
            and members.is_open.any()
            and (members.root != members.root[0]).any()
        ):
            candidates += _find_region_candidates(
                members, max(overlap - start, 1), window_size, percent, top_k
            )
    pairs = np.unique(np.hstack(candidates), axis=1)
    is_top_k = np.arange(pairs.shape[1]) - pairs[0].searchsorted(pairs[0]) < top_k
    return pa.table(list(pairs[:, is_top_k]), ["doc_id", "distance", "partner"])


def _find_region_candidates(
    leaves: _LeafColumns, first_index: int, window_size: int, percent: int, top_k: int
) -> Iterator[np.ndarray]:
    """Yield (doc_id, distance, partner) arrays, comparing each leaf from ``first_index`` on to its preceding window."""
    ids, roots, member_counts, is_unsettled, sizes, parities = leaves
    ranks = np.lexsort((ids, -member_counts)).argsort()
    num_words = min(map(len, parities)) // 8
    folded_bitmaps = [
        np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
        for bits in parities
    ]
    bitmaps = np.stack(folded_bitmaps, axis=1)
    batch_size = min(
        max(_COMPARISON_BATCH_WORDS // (num_words * window_size), 1), window_size
    )
    for start in range(first_index, len(ids), batch_size):
        end = min(start + batch_size, len(ids))
        later = np.arange(start, end)[:, None]
        earlier = np.arange(max(start - window_size, 0), end)[None, :]
        bit_diffs = np.bitwise_count(
            bitmaps[:, start:end, None] ^ bitmaps[:, None, earlier[0, 0] : end]
        )
        distance = np.maximum(
            bit_diffs.sum(axis=0, dtype=np.int32), np.abs(sizes[later] - sizes[earlier])
        )
        is_candidate = (100 + percent) * distance <= (100 - percent) * (
            sizes[later] + sizes[earlier]
        )
        is_candidate &= (earlier < later) & (later - earlier <= window_size)
        is_candidate &= (roots[later] != roots[earlier]) & (
            is_unsettled[later] | is_unsettled[earlier]
        )
        for axis, src, dst in (
            ((1, later, earlier), (0, earlier, later)) if is_candidate.any() else ()
        ):
            sort_key = np.where(
                is_candidate & (ranks[src] > ranks[dst]),
                distance * len(ids) + dst,
                _EXCLUDED_DISTANCE,
            )
            kth = min(top_k, sort_key.shape[axis]) - 1
            is_top_k = (sort_key < _EXCLUDED_DISTANCE) & (
                sort_key <= np.partition(sort_key, kth, axis).take([kth], axis)
            )
            yield np.stack(
                [
                    column[is_top_k]
                    for column in np.broadcast_arrays(ids[src], distance, ids[dst])
                ]
            )
