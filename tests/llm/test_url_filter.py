"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, left, lit

from gaugespark.llm import queries
from gaugespark.llm.boosting import BoostingConfig, fit_boosted_trees
from gaugespark.llm.url_features import lexical_features, url_parts
from gaugespark.llm.url_filter import fit_url_model, classify_urls
from gaugespark.llm.url_rules import ALLOW, BLOCK, Rule
from tests.comparison import assert_same_table, get_physical_plan
from tests.llm.made_up import words

FAST_BOOSTING = BoostingConfig(trees=4, learning_rate=0.8)


def make_url_df(spark, urls, blocked=None):
    columns = {
        "page_id": pa.array(range(len(urls)), pa.int64()),
        "url": pa.array(urls, pa.string()),
    }
    labels = pa.array(blocked or [None] * len(urls), pa.bool_())
    return spark.createDataFrame(pa.table(columns | {"blocked": labels}))


def generate_labelled_urls(count: int, seed: int) -> tuple[list[str], list[bool]]:
    """Generate URLs and their labels, with about half of them blocked.

    Each blocked URL has one signal: a random host, many tracking parameters, or a low-reputation suffix.
    """
    rng, urls, blocked = random.Random(seed), [], []
    for i in range(count):
        host, *path_segments = words(rng.randint(2, 4), seed * count + i)
        suffix = rng.choice(["example", "invalid"])
        param_count = rng.randint(0, 2)
        variant = rng.randrange(6)
        if variant == 0:
            host = f"{rng.getrandbits(40):010x}7"
        elif variant == 1:
            param_count = rng.randint(5, 9)
        elif variant == 2:
            suffix = "testing"
        urls.append(
            f"https://{host}.{suffix}/{'/'.join(path_segments)}?{'&'.join(['k=v'] * param_count)}"
        )
        blocked.append(variant < 3)
    return urls, blocked


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_url_model(make_url_df(spark, []))


@pytest.mark.parametrize("large", [False, True])
def test_model_generalizes_to_unseen_urls(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    model = fit_url_model(
        make_url_df(spark, *generate_labelled_urls(1_500, 1)),
        600 if large else 2_000,
        FAST_BOOSTING,
    )
    classified_df = classify_urls(
        make_url_df(spark, *generate_labelled_urls(500, 2)), model
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        >= 495
    )
    plan = get_physical_plan(classified_df)
    assert "Python" not in plan and large == ("hashpartitioning" in plan)


def test_boosted_trees_match_row_by_row_reference(spark):
    rng = random.Random(3)
    config = BoostingConfig(trees=3, depth=2, min_gain=0)
    points = [
        (rng.randrange(5), rng.randrange(6), rng.randrange(4)) for _ in range(400)
    ]
    labels = [(a > 1 and b < 4) != (rng.random() < 0.1 * c) for a, b, c in points]
    margins = [math.log((sum(labels) + 1) / (400 - sum(labels) + 1))] * 400

    def compute_leaf_stats(splits: list[tuple]) -> tuple[list, Counter, Counter]:
        paths = [
            tuple(point[feature] > threshold for feature, threshold in splits)
            for point in points
        ]
        gradients, hessians = Counter(), Counter()
        for path, margin, label in zip(paths, margins, labels):
            probability = 1 / (1 + math.exp(-margin))
            gradients[path] += probability - label
            hessians[path] += probability * (1 - probability)
        return paths, gradients, hessians

    def score_splits(splits: list[tuple]) -> float:
        _, gradients, hessians = compute_leaf_stats(splits)
        return sum(
            gradients[path] ** 2 / (hessians[path] + config.l2) for path in gradients
        )

    for _ in range(config.trees):
        splits = []
        for _ in range(config.depth):
            splits = max(
                (
                    [*splits, (feature, threshold)]
                    for feature in range(3)
                    for threshold in range(5)
                ),
                key=score_splits,
            )
        paths, gradients, hessians = compute_leaf_stats(splits)
        steps = (gradients[path] / (hessians[path] + config.l2) for path in paths)
        margins = [
            margin - config.learning_rate * step for margin, step in zip(margins, steps)
        ]

    train_df = spark.createDataFrame(
        [(*point, label) for point, label in zip(points, labels)],
        ["a", "b", "c", "bad"],
    )
    model = fit_boosted_trees(train_df, ["a", "b", "c"], "bad", config)
    probabilities = [
        probability for (probability,) in train_df.select(model.probability()).collect()
    ]
    assert probabilities == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins], abs=1e-4
    )
    assert (
        fit_boosted_trees(train_df.repartition(5, "c"), ["a", "b", "c"], "bad", config)
        == model
    )


def test_lexical_features(spark):
    urls = ["http://A-1.b-2.example//x/y9.html?p=1&&q=2;r#z?s=3", None, "ab" * 9]
    urls.append("🙂" * 3 + "".join(map(chr, range(300))))
    first, *others = (
        make_url_df(spark, urls)
        .withColumns(url_parts())
        .withColumns(lexical_features())
        .collect()
    )
    assert (
        first.host_depth,
        first.path_depth,
        first.host_hyphens,
        first.parameters,
    ) == (3, 2, 2, 3)
    assert (first.url_length, first.digit_ratio, first.host_digit_ratio) == (
        len(urls[0]),
        6 / len(urls[0]),
        2 / 15,
    )
    for row in (first, *others):
        frequencies = [
            count / len(row.url) for count in Counter(row.url or "").values()
        ]
        assert row.entropy == pytest.approx(
            -sum(freq * math.log2(freq) for freq in frequencies)
        )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, untaught):
    rules = [*queries.URL_RULES, Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/ab")]
    cases = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org?/es/": ("example.org", "", None, ALLOW),
        "ftp://com/de/\n#http://org/": ("com", "/de/\n", "com/de/", BLOCK),
        "://u@É.com:80/de/": ("u@É.com:80", "/de/", None, ALLOW),
        "http://a.test/abc": ("a.test", "/abc", "test/ab", BLOCK),
        "http://org/" + "x." * 100_000: ("org", "/" + "x." * 100_000, "org/", ALLOW),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, ALLOW)),
    }
    conflicting_columns = dict.fromkeys(
        ["host", "verdict", "row", "seen", "entropy", "a.b"], lit("mine")
    )
    classified_rows = classify_urls(
        make_url_df(spark, [*cases] * 2).withColumns(conflicting_columns),
        untaught,
        rules,
    ).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in classified_rows] == [
        *cases.values()
    ] * 2
    assert {
        (row.row, row.seen, row.entropy, row["a.b"], row.block_score)
        for row in classified_rows
    } == {("mine",) * 4 + (0.5,)}
    assert classify_urls(make_url_df(spark, []), untaught).collect() == []
    with pytest.raises(ValueError, match="deny"):
        classify_urls(make_url_df(spark, []), untaught, [Rule("deny", "org")])


def test_unique_hosts_do_not_leak_labels(spark):
    rng = random.Random(5)
    urls = [
        f"https://{''.join(rng.sample('abcdefghijklmnopq', 9))}.example/"
        for _ in range(600)
    ]
    model = fit_url_model(
        make_url_df(spark, urls, [rng.random() < 0.5 for _ in urls]),
        how=BoostingConfig(min_gain=12),
    )
    assert not model.trees.trees


def test_query_matches_reference_sql_and_generalizes_to_unmatched_urls(
    spark, medium_dir
):
    classified_df = spark.createDataFrame(
        queries.url_verdicts(spark, medium_dir).toArrow()
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
        expected = connection.sql(queries.URL_RULINGS_SQL).to_arrow_table()
    rule_verdicts_df = classified_df.withColumn(
        "verdict", expr("IF(rule IS NULL, NULL, verdict)")
    ).drop("block_score")
    assert_same_table(rule_verdicts_df, expected)
    scores = dict(
        classified_df.filter("rule IS NULL")
        .groupBy(left("path", lit(4)))
        .avg("block_score")
        .collect()
    )
    assert scores["/fr/"] < 0.5 < scores["/es/"]
