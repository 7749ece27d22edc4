"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Both the positives and the negatives of an anchor are the top-k rows in a score range, or *window*. They are found with
threshold joins. The first join covers only the top of each window, which lets the index prune most pairs. Windows with
fewer than k rows are retried with a lower threshold, and the last join reaches the lower bound, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    struct,
    transform,
)

from gaugespark.functions import is_finite
from gaugespark.llm.threshold_join import VectorTable
from gaugespark.scaling.lineage import materialize_as_table, materialize_with_metrics

_WINDOW_KEY = ["query_id", "window"]
_NO_LIMIT = 2**63 - 1

# Fraction of the remaining score window, from the top, searched by each join except the last. Positives score far
# below the maximum possible score, while negatives are concentrated just below their upper bound.
_POSITIVE_REACH = (1 / 4, 3 / 8)
_NEGATIVE_REACH = (1 / 64, 1 / 8)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. A negative scores between ``low_percent`` and ``high_percent`` of its positive's score.

    Each component ``x`` is quantised to ``floor(scale * x)`` so that scores are exact. Each task holds about
    ``tile_values`` vector components of candidate rows and the same number for anchors.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    tile_values: int = 1 << 24

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                "mining needs a positive, a negative, and 0 <= low_percent < high_percent <= 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``label`` and ``embedding``. ``is_anchor`` is a predicate on ``vec_id``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with ties going to the
    smaller id. The positives are the top-ranked rows with the anchor's label, excluding the anchor itself. For each
    positive, the result holds the top-ranked rows with a different label in its score window, as ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. A positive that
    scores below zero, or has no rows in its window, produces no triplets.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the smallest label and vector. Shorter vectors are zero-padded, scores must fit in 64 bits, and other
    columns are ignored. Empty input gives an empty result.
    """
    table = VectorTable(
        _quantise_embeddings(embeddings, config.scale), config.tile_values
    )
    anchors = materialize_as_table(table.rows.filter(is_anchor))

    score_bound = coalesce(
        (col("norm") * table.greatest_norm * (1 + 1e-9) + 1).try_cast("long"),
        lit(_NO_LIMIT),
    )
    positive_windows = anchors.select(
        "vec_id", lit(0).cast("long"), -score_bound, score_bound
    ).toDF(*_WINDOW_KEY, "low", "high")
    positives = _top_k_per_score_window(
        table, anchors, positive_windows, True, config.positives, _POSITIVE_REACH
    )

    decimal_score = "CAST(score AS DECIMAL(22))"
    negative_windows = positives.filter("score >= 0").selectExpr(
        "query_id",
        "vec_id AS window",
        f"({decimal_score} * {config.low_percent} + 99) DIV 100 AS low",
        f"{decimal_score} * {config.high_percent} DIV 100 AS high",
        "score AS positive_score",
    )
    negatives = _top_k_per_score_window(
        table, anchors, negative_windows, False, config.negatives, _NEGATIVE_REACH
    )
    return negatives.join(negative_windows, _WINDOW_KEY).selectExpr(
        "query_id AS anchor_id",
        "window AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    non_null_rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).dropna()
    valid_rows = non_null_rows.filter(
        forall("embedding", lambda value: is_finite(value))
    )
    vector = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    ).alias("vector")
    deduplicated = (
        valid_rows.groupBy("vec_id")
        .agg(F.min(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    return deduplicated.select("vec_id", "label", vector)


def _top_k_per_score_window(
    table: VectorTable,
    anchors: DataFrame,
    windows: DataFrame,
    same_label: bool,
    k: int,
    search_fractions: Sequence[float],
) -> DataFrame:
    """Return the top ``k`` rows in each score window from ``low`` to ``high``, with their ``rank``.

    Each join covers only the scores between its threshold and the previous join's, so no pair is matched twice.
    """
    top_k = windows.selectExpr(
        *_WINDOW_KEY, "0L AS vec_id", "0L AS score", "0 AS rank"
    ).limit(0)
    by_score_desc = Window.partitionBy(*_WINDOW_KEY).orderBy(desc("score"), "vec_id")
    low, high = col("low"), col("high")
    thresholds = [
        greatest(low, high - floor((high.cast("double") - low) * fraction))
        for fraction in search_fractions
    ]
    for threshold in (*thresholds, low):
        pending_windows = windows.join(
            top_k.filter(col("rank") == k), _WINDOW_KEY, "left_anti"
        ).filter(threshold <= high)
        score_ranges = collect_list(
            struct("window", threshold.alias("low"), high.alias("high"))
        )
        ranges_by_anchor = pending_windows.groupBy(col("query_id").alias("vec_id")).agg(
            score_ranges.alias("windows")
        )
        queries, metrics = materialize_with_metrics(
            anchors.join(ranges_by_anchor, "vec_id"), open=count("*")
        )
        if metrics["open"]:
            matches = table.best_matches(queries, metrics["open"], same_label, k).union(
                top_k.drop("rank")
            )
            ranked = matches.withColumn("rank", row_number().over(by_score_desc))
            top_k = materialize_as_table(ranked.filter(col("rank") <= k))
        high = threshold - 1
    return top_k
