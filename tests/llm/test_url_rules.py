"""Tests for URL rule matching. All URLs and rules are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gaugespark.llm.url_filter import fit_url_model, classify_urls, label_by_rules
from gaugespark.llm.url_rules import ALLOW, BLOCK, RuleTable, with_matching_rule
from tests.comparison import get_physical_plan

RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_rule_match(host: str, path: str, rules: list[tuple]) -> tuple | None:
    matches = [
        (
            len(host_suffix + path_prefix),
            verdict == BLOCK,
            len(host_suffix),
            (host_suffix + path_prefix, verdict),
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return max(matches)[-1] if matches else None


@pytest.mark.parametrize("large", [False, True])
def test_rule_table_matches_brute_force_reference(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(7)

    def generate_host_path(
        labels: list[str], min_labels: int, max_labels: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices(labels, k=rng.randint(min_labels, max_labels)))
        return host, "".join(rng.choices("/a🙂", k=rng.randint(0, max_labels + 1)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_path(["a", "ba", "é", ""], 1, 3))
        for _ in range(400)
    ]
    host_paths = [
        generate_host_path(["a", "ba", "é", "", "c"], 0, 5) for _ in range(1_000)
    ] + [("a.a", "/a")] * 500
    urls = spark.createDataFrame(pa.table(list(zip(*host_paths)), ["host", "path"]))
    result = with_matching_rule(
        urls, RuleTable(spark.createDataFrame(rules, RULES_SCHEMA))
    )
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(host_paths)
    assert [row.rule for row in rows] == [
        brute_force_rule_match(row.host, row.path, rules) for row in rows
    ]
    assert {row.rule and row.rule.verdict for row in rows} == {ALLOW, BLOCK, None}
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_join_on_skewed_host_produces_only_matching_pairs(spark):
    ids_df = spark.range(50_000)
    rules = ids_df.selectExpr(
        "'block' AS verdict",
        "'blogs.example' AS host",
        "concat('/', 2 * id, '/') AS path",
    )
    urls = ids_df.selectExpr(
        "'www.blogs.example' AS host", "concat('/', id, '/post') AS path"
    )
    assert RuleTable(rules).fitting(urls).count() == 25_000


def test_labelling_and_classification_handle_edge_case_rules_and_urls(spark):
    long_path = "/" + "x" * 100_000
    rows = [
        (BLOCK, "ADS.example", None),
        (ALLOW, "ads.example", ""),
        *[(ALLOW, "ads.example", long_path)] * 2,
    ]
    rules_df = spark.createDataFrame(
        [*rows, (None, "example", "/"), (BLOCK, None, None)], RULES_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["rule_host", "lengths", "blocks", "a.b"], lit("mine")
    )
    rules = RuleTable(rules_df.withColumns(conflicting_columns))
    urls = [
        "http://x.Ads.example",
        f"http://ads.example{long_path}?",
        "http://roads.example/",
        "ads.example",
        None,
    ]
    pages = spark.createDataFrame(
        list(enumerate(urls * 2)), "page_id long, url string"
    ).withColumns(conflicting_columns)
    assert dict(label_by_rules(pages, rules).collect()) == {
        urls[0]: True,
        urls[1]: False,
    }

    untrained_model = fit_url_model(label_by_rules(pages, RuleTable(rules_df.limit(0))))
    classified_rows = (
        classify_urls(pages, untrained_model, rules).orderBy("page_id").collect()
    )
    expected = [
        ("ads.example", BLOCK),
        (f"ads.example{long_path}", ALLOW),
        *[(None, ALLOW)] * 3,
    ]
    assert [(row.rule, row.verdict) for row in classified_rows] == expected * 2
    assert {row[name] for row in classified_rows for name in conflicting_columns} == {
        "mine"
    }
    assert classify_urls(pages.limit(0), untrained_model, rules).collect() == []
    with pytest.raises(ValueError, match="deny"):
        RuleTable(rules_df.replace(BLOCK, "deny"))
