from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gaugespark.llm import queries
from gaugespark.llm.corpus import read_corpus_table
from gaugespark.llm.decontamination import (
    NUMBER_WORDS,
    UNITS,
    find_benchmark_matches,
    flag_contamination,
)
from gaugespark.reporting import REPORT_DIR_KEY
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
    rows,
)

# Synthetic benchmark question.
QUESTION_TEMPLATE = "{} buys {} {} of rice and hands {} {} to {} so how much more rice has {} than {} now?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 12, "kg", 5, "kg", "Olek", "Mara", "Olek"
)
PASSAGE = generate_prose(49, 1)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "Why do owls hoot at dusk?"),
    (5, "Why not?"),
    (6, None),
    (7, ""),
]
CHINESE_QUESTION_TEMPLATE = (
    "小明有{}个苹果，他给了小红{}个苹果，请问小明现在还剩下多少个苹果？"
)
BENCHMARK_ITEMS += [
    (8, CHINESE_QUESTION_TEMPLATE.format(12, 5)),
    (9, "Define photosynthesis briefly."),
]


@pytest.mark.parametrize("large", [False, True])
def test_detects_copies_and_consistent_template_variants(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    cases = {
        BENCHMARK_QUESTION: 1,
        BENCHMARK_QUESTION.upper(): 1,
        BENCHMARK_QUESTION.title().replace(" ", ",\n"): 1,
        QUESTION_TEMPLATE.format(
            "Ines", "7.5", "pounds", "three", "pounds", "Tariq", "Ines", "Tariq"
        ): 1,
        QUESTION_TEMPLATE.format(
            "Ines", 8, "pounds", 3, "pounds", "Tariq", "Wen", "Bodil"
        ): None,
        QUESTION_TEMPLATE.format(
            "Ines", 8, "pounds", 3, "pounds", "Ines", "Ines", "Ines"
        ): None,
        QUESTION_TEMPLATE.format(
            "Ines", 8, "pounds", 3, "hours", "Tariq", "Ines", "Tariq"
        ): None,
        " ".join(PASSAGE.split()[10:23]): 2,
        " ".join(PASSAGE.split()[10:19]): None,
        " ".join(
            "other" if i % 12 == 11 else word for i, word in enumerate(PASSAGE.split())
        ): 2,
        f"{PASSAGE} " * 500: 2,
        "why do owls hoot at dusk": 4,
        "Why not?": 5,
        f"请看下题：{CHINESE_QUESTION_TEMPLATE.format(12, 5)}答案见后。": 8,
        CHINESE_QUESTION_TEMPLATE.format(30, 9): 8,
        CHINESE_QUESTION_TEMPLATE.format(12, 5)[:10]: None,
        "define photosynthesis, briefly": 9,
        "define photosynthesis slowly": None,
    }
    texts = [
        f"{generate_prose(30, 2)} {text} {generate_prose(30, 3)}" for text in cases
    ] + EDGE_CASE_TEXTS
    result_df = flag_contamination(
        documents(spark, texts), rows(spark, BENCHMARK_ITEMS, "item_id")
    )
    assert collect_by_doc_id(result_df, "item_id") == [
        *cases.values(),
        *[None] * len(EDGE_CASE_TEXTS),
    ]


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs_df = documents(spark, [BENCHMARK_QUESTION])
    assert collect_by_doc_id(
        flag_contamination(docs_df, rows(spark, [], "item_id")), "contaminated"
    ) == [False]
    assert collect_by_doc_id(
        flag_contamination(
            docs_df, rows(spark, [(None, BENCHMARK_QUESTION)], "item_id")
        ),
        "contaminated",
    ) == [True]


def test_items_without_words_are_reported(spark, configure, tmp_path):
    configure({REPORT_DIR_KEY: str(tmp_path)})
    flag_contamination(
        documents(spark, []), rows(spark, [*BENCHMARK_ITEMS, (10, "?!")], "item_id")
    )
    assert sorted(
        row.item_id
        for row in spark.read.parquet(f"{tmp_path}/items_not_searched").collect()
    ) == [6, 7, 10]


def test_shared_prompt_causes_no_row_explosion_or_false_positives(spark):
    prompt = "Read the following question with care and give your answer in a box after your reasons."
    num_items = 2_000
    items = [(i, f"{prompt} {generate_prose(14, i)}") for i in range(num_items)]
    texts = [
        *(
            f"{prompt} Unlike {generate_prose(14, num_items + i)}"
            for i in range(num_items)
        ),
        items[77][1],
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), rows(spark, items, "item_id")
    ).collect()
    assert len(matches) <= num_items + 10
    assert [(row.doc_id, row.item_id) for row in matches if row.contaminated] == [
        (num_items, 77)
    ]


def canonical(text: str) -> tuple[tuple, tuple]:
    def mask_token(token: str) -> str:
        if token[0].isdigit() or token.lower() in NUMBER_WORDS:
            return "<number>"
        return (
            "<unit>"
            if token.lower() in UNITS
            else "<name>" if token.istitle() and token[1:] else token.lower()
        )

    tokens = re.findall("[A-Za-z]+|[0-9]+", text)
    return tuple(map(str.lower, tokens)), tuple(map(mask_token, tokens))


def brute_force_contamination(texts: list[str], items: list[str]) -> list[bool]:
    ngrams_by_item, seen_templates = {}, set()
    for item_tokens, item_template in dict.fromkeys(map(canonical, items)):
        template_key = item_template, tuple(
            item_tokens.index(token)
            for token, masked in zip(item_tokens, item_template)
            if token != masked
        )
        starts = range(max(len(item_tokens) - 8, 0), -1, -1)
        ngrams = {
            item_template[i : i + 8]: i
            for i in starts
            if sum("<" not in masked for masked in item_template[i : i + 8]) >= 4
        }
        ngrams_by_item[item_tokens, item_template] = (
            {} if template_key in seen_templates else ngrams
        ) | {item_tokens[i : i + 8]: i for i in starts}
        seen_templates.add(template_key)
    item_counts = Counter(
        ngram for ngrams in ngrams_by_item.values() for ngram in ngrams
    )
    first_item_by_ngram = {
        ngram: item
        for item, ngrams in reversed(ngrams_by_item.items())
        for ngram in ngrams
    }

    def contains_item(
        doc_tokens: tuple, doc_template: tuple, item_tokens: tuple, item_template: tuple
    ) -> bool:
        positions = {
            ngram: range(i, i + len(ngram))
            for ngram, i in ngrams_by_item[item_tokens, item_template].items()
        }
        literal_ngrams = {ngram for ngram in positions if "<" not in "".join(ngram)}
        min_count = min(item_counts[ngram] for ngram in literal_ngrams)
        distinctive_ngrams = {
            ngram
            for ngram in positions
            if item_counts[ngram]
            <= (max(8, 2 * min_count) if ngram in literal_ngrams else 8)
        }
        verbatim = set()
        common = set()
        positions_by_offset = defaultdict(set)
        for i, sequence in (
            (i, sequence)
            for i in range(len(doc_tokens))
            for sequence in (doc_tokens, doc_template)
        ):
            if (
                ngram := sequence[i : i + min(len(item_tokens), 8)]
            ) in distinctive_ngrams:
                offset = i - positions[ngram][0]
                positions_by_offset[offset].update(positions[ngram])
                verbatim.update(
                    positions[ngram]
                    if all(
                        item_tokens[p] == doc_tokens[p + offset]
                        for p in positions[ngram]
                    )
                    else ()
                )
            elif ngram in literal_ngrams and first_item_by_ngram[ngram] == (
                item_tokens,
                item_template,
            ):
                common.update(positions[ngram])
        matched = set(verbatim)
        for offset, covered in positions_by_offset.items():
            slots = {
                (item_template[p], item_tokens[p], doc_tokens[p + offset])
                for p in covered
                if item_template[p] != item_tokens[p]
            }
            names = [
                doc_value for slot_type, _, doc_value in slots if slot_type == "<name>"
            ]
            if len({item_value for _, item_value, _ in slots}) == len(slots) and len(
                set(names)
            ) == len(names):
                matched |= covered
        min_tokens = min(
            13,
            len(
                {
                    p
                    for ngram in distinctive_ngrams & literal_ngrams
                    for p in positions[ngram]
                }
            ),
        )
        coverage = len(matched) / len(
            {p for ngram in distinctive_ngrams for p in positions[ngram]}
        )
        return (
            len(verbatim) >= min_tokens
            or len(matched) >= min_tokens
            and coverage >= 0.6
            or len(common) >= 50
        )

    return [
        any(contains_item(*parsed_doc, *item) for item in ngrams_by_item)
        for parsed_doc in map(canonical, texts)
    ]


def test_flags_match_brute_force_template_alignment(spark):
    rng = random.Random(6)
    passage = generate_prose(63, 9)
    prompt = generate_prose(21, 8).lower()
    templates = [
        QUESTION_TEMPLATE,
        "If {} walks {} {} and rests for {} {} can {} and {} still meet {} by noon?",
    ]

    def generate_question() -> str:
        names = rng.choices(["Mara", "Olek", "Ines"], k=4)
        units = rng.choices(["kg", "hours"], k=2)
        return rng.choice(templates).format(
            names[0], rng.randint(1, 4), units[0], "two", units[1], *names[1:]
        )

    def perturb(text: str) -> str:
        tokens = text.split()[rng.choice((0, 0, 3, 9)) :]
        return " ".join(
            "other" if rng.random() < 0.04 else token
            for token in tokens[: rng.choice((9, 21, 55, 99))]
        )

    items = [generate_question() for _ in range(14)] + [
        f"{prompt} {generate_prose(rng.randint(1, 9), seed)}" for seed in range(10, 22)
    ]
    items += [
        *(f"{passage} {generate_prose(7, seed)}" for seed in range(30, 42)),
        "la di da " * 9,
        "Name a metal.",
    ]
    texts = [
        perturb(rng.choice([generate_question(), rng.choice(items)]))
        for _ in range(300)
    ] + items
    benchmark_df = rows(spark, enumerate(items), "item_id")
    flags = collect_by_doc_id(
        flag_contamination(documents(spark, texts), benchmark_df), "contaminated"
    )
    assert flags == brute_force_contamination(texts, items)
    assert all(flags[300:]) and 50 < sum(flags[:300]) < 250


def test_query_is_consistent_with_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text: str, n: int) -> set:
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[start:] for start in range(n))))

    items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    short_ngrams, long_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (8, 13)
    )
    flags = collect_by_doc_id(
        queries.benchmark_contamination(spark, medium_dir), "contaminated"
    )
    assert any(flags)
    for text, flagged in zip(
        collect_by_doc_id(read_corpus_table(spark, medium_dir), "text"),
        flags,
        strict=True,
    ):
        assert (
            bool(extract_ngrams(text, 13) & long_ngrams)
            <= flagged
            <= bool(extract_ngrams(text, 8) & short_ngrams)
        )
