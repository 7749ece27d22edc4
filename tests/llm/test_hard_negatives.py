from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from gaugespark.llm.hard_negatives import MiningConfig, mine_hard_negatives
from gaugespark.llm.threshold_index import ThresholdIndex

SCHEMA = "vec_id long, label string, embedding array<double>"


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    ]
    valid_rows.sort(reverse=True)
    quantized = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in valid_rows
    }
    triplets = []
    for anchor_id, (anchor_label, anchor_vector) in quantized.items():
        if anchor_id % anchor_stride == 0:
            scores = {
                vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
                for vec_id, (_, vector) in quantized.items()
            }
            ranked_ids = sorted(
                quantized.keys() - {anchor_id},
                key=lambda vec_id: (-scores[vec_id], vec_id),
            )
            for positive_id in [
                vec_id for vec_id in ranked_ids if quantized[vec_id][0] == anchor_label
            ][: config.positives]:
                low, high = (
                    percent * scores[positive_id]
                    for percent in (config.low_percent, config.high_percent)
                )
                negative_ids = [
                    vec_id
                    for vec_id in ranked_ids
                    if quantized[vec_id][0] != anchor_label
                    and low <= 100 * scores[vec_id] <= high
                ]
                for rank, vec_id in enumerate(negative_ids[: config.negatives], 1):
                    triplets.append(
                        (
                            anchor_id,
                            positive_id,
                            rank,
                            vec_id,
                            scores[positive_id],
                            scores[vec_id],
                        )
                    )
    return sorted(triplets)


def generate_edge_case_vectors() -> list[tuple]:
    """Generate dense and sparse vectors of varying norm and dimension, with many ties and some invalid rows.

    A third of the rows share the same vector.
    """
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2_400, 20)) * rng.choice([0.01, 0.2, 3], size=(2_400, 1))
    matrix[::3] = matrix[0]
    matrix[1::6] = np.round(matrix[1::6] * (rng.random((400, 20)) < 0.15))
    labels = rng.choice(
        ["common", "common", "common", "other", "third"], 2_400
    ).tolist()
    rows = [
        (i - 70, label, vector)
        for i, (label, vector) in enumerate(zip(labels, matrix.tolist()))
    ]
    rows += [
        (7_000, "alone", [1.0] * 20),
        (7_035, "third", [0.0] * 20),
        (7_070, "other", []),
        (7_105, "other", [0.5]),
    ]
    rows += [
        (7_140, "pair", [1.0, 2.0]),
        (7_141, "pair", [-1.0, -2.0]),
        (7_175, "third", [4e5] * 21),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0]]
    rows += [
        (8_050 + 35 * i, "common", vector) for i, vector in enumerate(invalid_vectors)
    ]
    return [
        *rows,
        *rows[:40],
        (0, "another", [9.0]),
        (None, "common", [9.0] * 20),
        (9_100, None, [9.0] * 20),
    ]


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 3, 0, 100, 16, tile_values=21 * 60)],
    ids=["one tile", "many"],
)
def test_triplets_match_brute_force(spark, mining):
    rows = generate_edge_case_vectors()
    conflicting_columns = dict.fromkeys(
        ["vector", "norm", "score", "rank", "row", "a.b"], lit("mine")
    )
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    triplets_df = mine_hard_negatives(embeddings_df, expr("vec_id % 35 = 0"), mining)
    assert (
        sorted(map(tuple, triplets_df.collect()))
        == brute_force_triplets(rows, 35, mining)
        != []
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", [1.0])]], ids=["empty", "no anchor"])
def test_returns_no_rows_without_anchors(spark, rows):
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), expr("vec_id = 0")
    )
    assert (
        triplets_df.columns[:3] == ["anchor_id", "positive_id", "rank"]
        and triplets_df.collect() == []
    )


@pytest.mark.parametrize("share", [-1.1, 0.0, 0.4, 0.8, 1.1])
def test_index_has_full_recall_and_prunes_more_at_higher_thresholds(share):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 96)) * rng.permutation(0.96 ** np.arange(96))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int16)
    low = np.full(40, int(share * 256**2))
    high = np.full(40, 60_000)
    index = ThresholdIndex(
        vectors[:40], low, high, np.linalg.norm(vectors.astype(float), axis=1).max()
    )
    scores = vectors[:40].astype(np.int64) @ vectors.T
    expected_indices = np.nonzero((scores >= low[0]) & (scores <= high[0]))
    assert sorted(zip(*index.probe(vectors))) == sorted(
        zip(*expected_indices, scores[expected_indices])
    )
    if share > 0:
        assert index.indexed_bands.mean() < 12 * (1.2 - share) / 2
        assert len(index.candidates(vectors)[0]) < scores.size / 10
