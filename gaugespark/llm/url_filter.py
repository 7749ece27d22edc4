"""URL filtering with explicit allow/block rules, falling back to boosted trees over features of the URL string.

Only built-in Spark functions are used. The model is a column expression plus one lookup table of statistics per suffix
type, so classification needs no shuffle as long as those tables can be broadcast. With larger tables, skewed hosts
are salted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log2,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from gaugespark.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from gaugespark.llm.corpus import NUM_FOLDS, bounded_sample
from gaugespark.llm.url_features import lexical_features, suffix_features, url_parts
from gaugespark.llm.url_rules import ALLOW, BLOCK, Rule, RuleTable, with_matching_rule
from gaugespark.scaling.joins import Lookup
from gaugespark.scaling.lineage import materialize_as_table

# Pseudo-count of URLs used to smooth each suffix's block rate towards the global rate.
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees over lexical features and suffix statistics, with the counts used to compute those statistics."""

    trees: BoostedTrees
    suffix_counts: Mapping[str, Lookup]
    blocked_share: float


def label_by_rules(pages: DataFrame, rules: Sequence[Rule] | RuleTable) -> DataFrame:
    """Return ``url`` and ``blocked`` for each row that matches a rule, as training labels for a model of the policy."""
    rule_verdicts = with_matching_rule(
        pages.select("url").withColumns(url_parts()), rules
    ).select("url", "rule.verdict")
    return rule_verdicts.dropna(subset="verdict").select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, max_rows: int = 200_000, how: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, after dropping nulls and duplicate rows.

    Suffix statistics are computed over all labelled URLs. The trees are fitted on a hash-based sample of at most
    ``max_rows`` URLs, using out-of-fold statistics to prevent target leakage.
    """
    urls = materialize_as_table(
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    base_rate = urls.agg((count_if("blocked") + 1) / (count("*") + 2)).first()[0]
    with_folds = urls.withColumns(
        {"doc_id": xxhash64("url"), "fold": pmod(F.hash("url"), lit(NUM_FOLDS))}
    )

    def count_by_fold(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("fold") == fold)) for fold in range(NUM_FOLDS))
        )

    parsed = with_folds.withColumns(url_parts())
    count_aggs = count_by_fold(lit(True)).alias("seen"), count_by_fold(
        col("blocked")
    ).alias("barred")
    suffix_counts = {
        name: Lookup(parsed.groupBy(key.alias(name)).agg(*count_aggs), [name])
        for name, key in _keys().items()
    }
    sample = bounded_sample(with_folds, max_rows).withColumns(url_parts())
    features_df, feature_names = _build_features(
        sample, suffix_counts, base_rate, col("fold")
    )
    return UrlModel(
        fit_boosted_trees(features_df, feature_names, "blocked", how),
        suffix_counts,
        base_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | RuleTable = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``block_score`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to a block rule and then to the longer host. If no rule
    matches, ``rule`` is null and the URL is blocked when its score exceeds the threshold, so a model fitted without
    labels allows everything. A null URL is treated as empty, a URL without ``://`` has an empty host and path, and
    there is no length limit. All rows are preserved, including duplicates. Existing columns with those five names are
    overwritten, and all others are preserved. Empty input returns an empty DataFrame.
    """
    parsed = pages.select("url", struct("*").alias("row")).withColumns(url_parts())
    features_df, _ = _build_features(
        with_matching_rule(parsed, rules),
        model.suffix_counts,
        model.blocked_share,
        lit(-1),
    )
    scored = features_df.select(
        "row", "host", "path", "rule", model.trees.probability().alias("block_score")
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    row = col("row").withField("host", col("host")).withField("path", col("path"))
    row = row.withField("rule", col("rule.name")).withField(
        "verdict", coalesce("rule.verdict", model_verdict)
    )
    return scored.select(
        row.withField("block_score", col("block_score")).alias("row")
    ).select("row.*")


def _keys() -> dict[str, Column]:
    """Return the suffix hashes used as grouping and join keys, which stay small regardless of URL length."""
    return {name: xxhash64(suffix) for name, suffix in suffix_features().items()}


def _build_features(
    urls: DataFrame,
    suffix_counts: Mapping[str, Lookup],
    base_rate: float,
    excluded_fold: Column,
) -> tuple[DataFrame, list[str]]:
    """Add all feature columns to the parsed URLs and return the DataFrame and the feature names.

    Counts exclude the row's own fold, or an average-sized fold if it has none, so they are on the same scale in
    training and inference.
    """

    def out_of_fold_count(count_col: str) -> Column:
        total = sum(col(count_col)[fold] for fold in range(NUM_FOLDS))
        return total - coalesce(get(count_col, excluded_fold), total / NUM_FOLDS)

    url_count, blocked_count = (
        coalesce(out_of_fold_count(count_col), lit(0))
        for count_col in ("seen", "barred")
    )
    smoothed_rate = (blocked_count + _PRIOR_WEIGHT * base_rate) / (
        url_count + _PRIOR_WEIGHT
    )
    lexical = lexical_features()
    features_df = urls.withColumns(_keys() | lexical)
    feature_names = list(lexical)
    for name, lookup in suffix_counts.items():
        statistics = {
            f"{name}_rate": smoothed_rate,
            f"{name}_support": rint(log2(url_count + 1)),
        }
        features_df = (
            lookup.attach_to(features_df, "left")
            .withColumns(statistics)
            .drop(name, "seen", "barred")
        )
        feature_names += statistics
    return features_df, feature_names
