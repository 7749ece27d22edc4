"""Near-duplicate detection using MinHash and an LSH forest.

1. Sketch each text's shingle set in a single pass, and deduplicate identical sets to one representative document.
2. Generate candidate pairs from the forest and verify them against the full sets. Verified pairs become graph edges.
3. In dense regions, first check only each document's nearest neighbours in a few trees, which connects most near
   duplicates. Then check more neighbours in all trees, skipping those already in the same component, until none remain.
4. Compute the connected components of the graph, which are the near-duplicate groups.

There are no false positives. An edge is missed only if, in every tree, its documents are either in different regions
(probability below one in ten million) or more than ``ForestConfig.branch_size`` apart in a region larger than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    first,
    lit,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gaugespark.llm.batches import apply_row_udf
from gaugespark.llm.corpus import exclude_documents
from gaugespark.llm.lsh_forest import (
    DenseRegionIndex,
    ForestConfig,
    search_sparse_regions,
)
from gaugespark.llm.shingles import (
    compute_minhash_signature,
    parity,
    make_permutation_multipliers,
    hash_shingles,
)
from gaugespark.scaling.components import connected_components
from gaugespark.scaling.joins import Lookup, join_lookup
from gaugespark.scaling.lineage import materialize_as_table

# Trees and neighbours per document in the first pass over dense regions, and the neighbour multiplier per later pass.
_FIRST_TREES, _FIRST_TRIES, _MORE_TRIES = 6, 2, 16

_SKETCH_FIELDS = {
    "size": pa.int64(),
    "digest": pa.binary(),
    "regions": pa.list_(pa.int64()),
}
_DEEP_SKETCH_FIELDS = {
    **_SKETCH_FIELDS,
    "paths": pa.list_(pa.int64()),
    "parity": pa.binary(),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 50 to 100, and a shingle needs a word"
            )

    def is_met(self, intersection_size: int, total_size: int) -> bool:
        """Return whether two sets meet the Jaccard threshold, where ``total_size`` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the group) and ``kept`` for each row.

    A text that is null or has no words has no shingles and never matches. A row with a null id never matches either,
    and is kept. Rows with the same id are treated as one document, which can match on any of its texts. Texts may be
    of any length, other columns are ignored, and empty input gives empty output.
    """
    forest = forest or ForestConfig.for_similarity(likeness.percent / 100)
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    sketches = materialize_as_table(_compute_sketches(texts, likeness, forest))
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    min_doc_id = F.min("doc_id").alias("doc_id")
    regions = first("regions").alias("regions")
    distinct_sets = materialize_as_table(
        valid_sketches.groupBy("digest").agg(
            min_doc_id, regions, count("*").alias("copies")
        )
    )
    duplicated_sets = distinct_sets.filter("copies > 1").selectExpr(
        "digest", "doc_id AS partner"
    )
    exact_matches = join_lookup(
        valid_sketches.select("doc_id", "digest"), duplicated_sets, ["digest"]
    )

    pairs, unsettled = search_sparse_regions(distinct_sets, forest)
    edges = _verify_candidate_pairs(pairs, texts, likeness)
    if not unsettled.isEmpty():
        edges = edges.union(
            _find_dense_region_edges(
                join_lookup(texts, unsettled, ["doc_id"]), likeness, forest
            )
        )

    roots = connected_components(
        edges.union(exact_matches.select("doc_id", "partner"))
    ).toDF("doc_id", "root")
    return join_lookup(
        sketches.select("doc_id", "size"), roots, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the lowest id in each group found by :func:`near_duplicate_groups`, preserving all columns."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, likeness).filter("NOT kept")
    )


def _compute_sketches(
    texts: DataFrame,
    likeness: SimilarityConfig,
    forest: ForestConfig,
    deep: bool = False,
) -> DataFrame:
    """Compute each shingle set's size, digest and regions. ``deep`` adds the paths and parity used in dense regions."""
    multipliers = make_permutation_multipliers(forest.signature_length)

    def compute_sketch(text: bytes) -> dict:
        shingles = hash_shingles(text, likeness.shingle_words)
        if not len(shingles):
            return {"size": 0}
        signature = compute_minhash_signature(shingles, multipliers)
        sketch = {
            "size": len(shingles),
            "digest": xxh3_128_digest(shingles),
            "regions": forest.regions(signature),
        }
        return (
            sketch | {"paths": forest.paths(signature), "parity": parity(shingles)}
            if deep
            else sketch
        )

    sketch_col = apply_row_udf(
        compute_sketch,
        pa.struct(_DEEP_SKETCH_FIELDS if deep else _SKETCH_FIELDS),
        col("text"),
    )
    return (
        texts.withColumn("sketch", sketch_col)
        .select("*", "sketch.*")
        .drop("text", "sketch")
    )


def _find_dense_region_edges(
    texts: DataFrame, likeness: SimilarityConfig, forest: ForestConfig
) -> DataFrame:
    """Return edges that give the same connected components as verifying every pair of neighbours in the forest."""
    texts = materialize_as_table(texts)
    sketches = _compute_sketches(texts, likeness, forest, deep=True).withColumn(
        "key", xxhash64("doc_id", "digest")
    )
    index = DenseRegionIndex(
        materialize_as_table(sketches.filter("size > 0").distinct()),
        forest,
        likeness.percent,
    )
    empty_roots = texts.selectExpr("doc_id", "doc_id AS root").limit(0)
    edges = _verify_candidate_pairs(
        index.search(empty_roots, None, _FIRST_TREES, _FIRST_TRIES).pairs,
        texts,
        likeness,
    )
    unsettled, top_k = None, _FIRST_TRIES
    while unsettled is None or not unsettled.isEmpty():
        roots = connected_components(edges).toDF("doc_id", "root")
        top_k = top_k * _MORE_TRIES
        pairs, unsettled = index.search(roots, unsettled, forest.trees, top_k)
        edges = roots.union(_verify_candidate_pairs(pairs, texts, likeness))
    return edges


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``doc_id`` and ``partner`` of the pairs whose full shingle sets meet the similarity threshold.

    Each text is shuffled once per ``cell`` that needs it, rather than once per pair.
    """
    endpoints = pairs.selectExpr(
        "cell", "doc_id", "explode(array_remove(partners, doc_id)) AS partner"
    ).selectExpr(
        "cell", "stack(2, doc_id, partner, partner, NULL) AS (doc_id, partner)"
    )
    cell_lookup = Lookup(
        endpoints.groupBy("cell", "doc_id").agg(
            collect_set("partner").alias("partners")
        ),
        ["doc_id"],
    )
    if not cell_lookup.size:
        return texts.selectExpr("doc_id", "doc_id AS partner").limit(0)

    def verify_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_sets, partners_by_doc = {}, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            shingles = hash_shingles(row["text"], likeness.shingle_words)
            shingle_sets.setdefault(row["doc_id"], {})[
                xxh3_128_digest(shingles)
            ] = shingles
            partners_by_doc[row["doc_id"]] = row["partners"]

        def is_match(left_id: int, right_id: int) -> bool:
            return any(
                likeness.is_met(
                    len(np.intersect1d(left, right, assume_unique=True)),
                    len(left) + len(right),
                )
                for left in shingle_sets[left_id].values()
                for right in shingle_sets[right_id].values()
            )

        edges = [
            {"doc_id": a, "partner": b}
            for a, partners in partners_by_doc.items()
            for b in partners
            if is_match(a, b)
        ]
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"doc_id": pa.int64(), "partner": pa.int64()})
        )

    cells = cell_lookup.attach_to(texts).groupBy("cell")
    return materialize_as_table(
        cells.applyInArrow(verify_cell, "doc_id long, partner long")
    )
