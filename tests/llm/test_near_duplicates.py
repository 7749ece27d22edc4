from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from gaugespark.llm import queries
from gaugespark.llm.corpus import read_corpus_table
from gaugespark.llm.lsh_forest import DenseRegionIndex, ForestConfig
from gaugespark.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, collect_by_doc_id, words


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        return (
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            }
            if tokens
            else set()
        )

    shingle_sets, group_ids = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= threshold_percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_edited_copies(
    original: list[str], count: int, seed: int, of_copies: float = 0.3
) -> list[str]:
    """Return the original text and `count` copies edited by word replacement, insertion or truncation.

    With probability `of_copies`, a copy is derived from any earlier version instead of always from the original.
    """
    rng, variants = random.Random(seed), [original]
    for i in range(count):
        variant = list(rng.choice(variants) if rng.random() < of_copies else original)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(variant))
            variant[position : position + rng.randint(0, 1)] = [f"edit{i}"]
        variants.append(variant[: len(variant) - rng.choice((0, 0, 0, 3, 9))])
    return [" ".join(variant) for variant in variants]


def generate_duplicate_heavy_corpus() -> list[str | None]:
    long_doc_tokens = words(400, 4)
    texts = (
        generate_edited_copies(words(150, 1), 250, 1)
        + generate_edited_copies(words(120, 2), 120, 2)[1:]
    )
    texts += [
        " ".join(long_doc_tokens[start : start + 200]) for start in range(0, 200, 10)
    ]
    texts += [
        text
        for seed in range(10, 25)
        for text in generate_edited_copies(words(130, seed), 3, seed)
    ]
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n\t"),
        "one two",
        "ONE  two",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(3).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    texts = generate_duplicate_heavy_corpus()
    actual = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(texts, percent)


def test_groups_match_brute_force_with_broadcast_disabled(spark, at_scale):
    texts = generate_edited_copies(words(150, 5), 60, 5) + ["the same few words"] * 40
    actual = near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(texts, 80)


def test_similarity_threshold_is_inclusive(spark):
    first_doc = words(104, 6)
    second_doc = words(104, 7)
    texts = [
        " ".join(tokens)
        for tokens in (first_doc, first_doc[:89], second_doc, second_doc[:88])
    ]
    assert collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(85)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_duplicate_groups(
        collect_by_doc_id(read_corpus_table(spark, small_dir), "text"), 85
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, small_dir).collect()))
        == expected
    )


@pytest.fixture
def proposals(monkeypatch) -> list[int]:
    """Record the number of candidate pairs returned by each `DenseRegionIndex.search` call."""
    pair_counts = []

    def search_spy(*args, original_search=DenseRegionIndex.search):
        result = original_search(*args)
        pair_counts.append(result.pairs.selectExpr("explode(partners)").count())
        return result

    monkeypatch.setattr(DenseRegionIndex, "search", search_spy)
    return pair_counts


def test_dense_cluster_generates_few_candidate_pairs(spark, proposals):
    texts = generate_edited_copies(words(300, 8), 1_000, 8, of_copies=0)
    groups_df = near_duplicate_groups(
        documents(spark, texts), forest=ForestConfig(trees=20, branch_size=64)
    )
    assert set(collect_by_doc_id(groups_df, "component_id")) == {0}
    assert sum(proposals) < 3 * len(texts)


def test_templated_documents_are_searched_within_dense_regions_without_losing_edges(
    spark, proposals
):
    base_tokens = words(300, 9)
    slot_values = np.random.default_rng(9).integers(2, size=(3_000, 29))
    template = " ".join(
        token + "{}" * (i in range(7, 297, 10)) for i, token in enumerate(base_tokens)
    )
    texts = [template.format(*row) for row in slot_values]
    # Each slot appears in five of the 296 shingles, so two texts meet the 85% threshold if at most four slots differ.
    edges = np.argwhere(
        np.triu(
            slot_values @ (1 - slot_values).T + (1 - slot_values) @ slot_values.T <= 4,
            1,
        )
    )
    forest_config = replace(ForestConfig.for_similarity(0.85), branch_size=96)
    group_ids = np.array(
        collect_by_doc_id(
            near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(85), forest_config
            ),
            "component_id",
        )
    )
    assert len(edges) > 150 and (group_ids[edges[:, 0]] == group_ids[edges[:, 1]]).all()
    assert set(np.flatnonzero(group_ids != np.arange(len(texts)))) <= set(edges.flat)
    assert sum(proposals) < len(texts) / 2
