"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Trees are oblivious (Prokhorenkova et al., NeurIPS 2018): all nodes at a level share the same split. A tree is then
a few comparisons and one array lookup, which keeps the whole model within the JVM's compilation size limit. Each
level requires one aggregation of the gradients by node, feature and bin. Only that histogram is collected to the
driver, and its size depends only on the hyperparameters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, percentile

from gaugespark.scaling.lineage import materialize

# Gradients are summed as integer multiples of this step, so that the model does not depend on row order.
_QUANTISATION_STEP = 1e-6

_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``l2`` regularises leaves with few rows; ``min_gain`` is the gain required to add a level."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 2.0


class Split(NamedTuple):
    """The split condition ``feature > threshold``."""

    feature: str
    threshold: float


class ObliviousTree(NamedTuple):
    """A tree with one split per level. The split outcomes form the bits of the leaf index."""

    splits: tuple[Split, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predicted log-odds are ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: tuple[ObliviousTree, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. The input must have the feature columns."""
        leaf_exprs = (
            f"array({', '.join(map(_double_literal_sql, tree.leaves))})[{_node_index_sql(tree.splits)}]"
            for tree in self.trees
        )
        return expr(
            f"1 / (1 + exp(-({' + '.join([_double_literal_sql(self.bias), *leaf_exprs])})))"
        )


class _HistogramBin(NamedTuple):
    node: int
    top: float
    gradient: float
    curvature: float


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model by minimising the logistic loss of a boolean ``label``. Features must be numeric and non-null.

    Training takes Newton steps and stops early when no split reaches ``min_gain``. Empty input gives a model that
    always predicts 0.5.
    """
    df = materialize(df.select(*features, label))
    quantile_levels = lit([i / config.bins for i in range(1, config.bins)])
    row_count, positive_count, *quantiles = df.agg(
        count("*"),
        count_if(label),
        *(percentile(feature, quantile_levels) for feature in features),
    ).first()
    model = BoostedTrees(
        math.log((positive_count + 1) / (row_count - positive_count + 1))
    )
    if positive_count in (0, row_count):
        return model
    binned_cols = {
        feature: _bin_upper_edge(feature, edges)
        for feature, edges in zip(features, quantiles, strict=True)
    }
    num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    binned_df = materialize(
        df.withColumns(binned_cols).repartition(num_partitions)
    ).coalesce(num_partitions)
    for _ in range(config.trees):
        tree = _grow_tree(
            binned_df.withColumn("_chance", model.probability()),
            features,
            label,
            config,
        )
        if not tree.splits:
            break
        model = replace(model, trees=(*model.trees, tree))
    return model


def _grow_tree(
    df: DataFrame, features: Sequence[str], label: str, config: BoostingConfig
) -> ObliviousTree:
    def compute_score(node_stats: dict[int, tuple[float, float]]) -> float:
        return (
            sum(
                gradient**2 / (hessian + config.l2)
                for gradient, hessian in node_stats.values()
            )
            / 2
        )

    splits, leaf_stats = (), {}
    for _ in range(config.depth):
        histogram = _build_histogram(df, features, label, splits)
        parent_score = compute_score(
            _compute_child_stats(histogram[features[0]], math.inf)
        )
        candidates = {
            Split(feature, threshold): _compute_child_stats(
                histogram[feature], threshold
            )
            for feature in features
            for threshold in sorted({hist_bin.top for hist_bin in histogram[feature]})[
                :-1
            ]
        }
        best_split = max(
            candidates, key=lambda split: compute_score(candidates[split]), default=None
        )
        if (
            best_split is None
            or compute_score(candidates[best_split]) - parent_score < config.min_gain
        ):
            break
        splits, leaf_stats = (*splits, best_split), candidates[best_split]
    leaf_weights = {
        node: -gradient / (hessian + config.l2)
        for node, (gradient, hessian) in leaf_stats.items()
    }
    return ObliviousTree(
        splits,
        tuple(
            config.learning_rate * leaf_weights.get(node, 0.0)
            for node in range(2 ** len(splits))
        ),
    )


def _build_histogram(
    df: DataFrame, features: Sequence[str], label: str, splits: Sequence[Split]
) -> dict[str, list[_HistogramBin]]:
    exploded_df = df.selectExpr(
        f"{_node_index_sql(splits)} AS node",
        f"bigint(rint((_chance - int({label})) / {_double_literal_sql(_QUANTISATION_STEP)})) AS gradient",
        f"bigint(rint(_chance * (1 - _chance) / {_double_literal_sql(_QUANTISATION_STEP)})) AS curvature",
        f"posexplode(array({', '.join(features)})) AS (feature, top)",
    )
    histogram = defaultdict(list)
    sums_df = exploded_df.groupBy("feature", "node", "top").sum("gradient", "curvature")
    for feature_index, node, upper_edge, gradient, hessian in sorted(sums_df.collect()):
        histogram[features[feature_index]].append(
            _HistogramBin(
                node,
                upper_edge,
                gradient * _QUANTISATION_STEP,
                hessian * _QUANTISATION_STEP,
            )
        )
    return histogram


def _compute_child_stats(
    bins: Iterable[_HistogramBin], threshold: float
) -> dict[int, tuple[float, float]]:
    """Return the gradient and Hessian sums of each child node after splitting at ``threshold``."""
    child_stats: dict[int, tuple[float, float]] = {}
    for hist_bin in bins:
        child = 2 * hist_bin.node + (hist_bin.top > threshold)
        gradient, hessian = child_stats.get(child, (0.0, 0.0))
        child_stats[child] = gradient + hist_bin.gradient, hessian + hist_bin.curvature
    return child_stats


def _bin_upper_edge(feature: str, edges: Sequence[float]) -> Column:
    """Return the smallest bin edge at or above the value. A split on any edge treats it the same as the raw value."""
    return F.filter(
        lit([*sorted(set(edges)), math.inf]), lambda edge: edge >= col(feature)
    )[0]


def _node_index_sql(splits: Sequence[Split]) -> str:
    bits = (
        f"IF({feature} > {_double_literal_sql(threshold)}, {1 << bit_index}, 0)"
        for bit_index, (feature, threshold) in enumerate(splits[::-1])
    )
    return " + ".join(bits) or "0"


def _double_literal_sql(value: float) -> str:
    return f"{value!r}D"
