from __future__ import annotations

import random
import re

import pytest

from gaugespark.llm import queries
from gaugespark.llm.corpus import read_corpus_table
from gaugespark.llm.repeated_spans import remove_repeated_spans
from tests.llm.made_up import documents, collect_by_doc_id, generate_prose, words

SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?]+[\"')\]”’]*(?=\s|$)|(?=\n)|$)\s*")


def reference_remove_repeated_spans(
    corpus: list[list[str]], span_sentences: int
) -> list[str]:
    seen, cleaned = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start in range(max(len(sentences) - span_sentences + 1, 1)):
            if (
                span := tuple(
                    tuple(sentence.lower().split())
                    for sentence in sentences[start : start + span_sentences]
                )
            ) in seen:
                duplicate_indices.update(range(start, start + span_sentences))
            seen.add(span)
        tokenized = [sentence.lower().split() for sentence in sentences]
        all_words = [word for sentence in tokenized for word in sentence]
        end = 0
        for index, sentence_words in enumerate(tokenized):
            start, end, context_size = (
                end,
                end + len(sentence_words),
                max(52 - len(sentence_words), 0) // 2,
            )
            for side, context in enumerate(
                (
                    all_words[max(start - context_size, 0) : start],
                    all_words[end : end + context_size],
                )
            ):
                if len(context) == context_size:
                    if (
                        context_key := (side, tuple(sentence_words), tuple(context))
                    ) in seen:
                        duplicate_indices.add(index)
                    seen.add(context_key)
        cleaned.append(
            "".join(
                sentence
                for index, sentence in enumerate(sentences)
                if index not in duplicate_indices
            )
        )
    return cleaned


@pytest.mark.parametrize("large", [False, True])
def test_matches_sequential_reference(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(4)
    terminators = (". ", "! ", "?\n", "\n", '." ', " 3.5. ") * 2
    sentences = [
        " ".join(words(3, seed)) + terminator
        for seed, terminator in enumerate(terminators)
    ]
    corpus = [rng.choices(sentences, k=rng.randint(0, 20)) for _ in range(150)]
    result = remove_repeated_spans(
        documents(spark, map("".join, corpus)), span_sentences=3
    )
    assert collect_by_doc_id(result, "text") == reference_remove_repeated_spans(
        corpus, 3
    )


def test_query_matches_sequential_reference(spark, medium_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    cleaned = [
        text.lstrip()
        for text in collect_by_doc_id(
            queries.repeated_passages(spark, medium_dir), "text"
        )
    ]
    assert (
        cleaned
        == reference_remove_repeated_spans(
            list(map(SENTENCE_PATTERN.findall, texts)), 4
        )
        != texts
    )


def test_keeps_first_occurrence_of_repeated_passage(spark):
    passage = generate_prose(56, 1)
    long_sentence = " ".join(words(55, 2)) + "."
    texts = [
        f"{generate_prose(14, 3)} {passage} Yes. No. Well.\n{long_sentence}",
        f"{generate_prose(14, 4)} {passage.upper().replace(' ', '  ')} {generate_prose(14, 5)}",
        f"{generate_prose(14, 6)} Yes. No. Well. {generate_prose(14, 7)} {long_sentence}",
        long_sentence,
        long_sentence,
        None,
    ]
    result = remove_repeated_spans(documents(spark, texts)).cache()
    shortened = texts[2].removesuffix(long_sentence)
    full_span = [(0, len(long_sentence))]
    assert collect_by_doc_id(result, "text") == [
        texts[0],
        f"{generate_prose(14, 4)} {generate_prose(14, 5)}",
        shortened,
        "",
        "",
        None,
    ]
    assert [list(map(tuple, spans)) for spans in collect_by_doc_id(result, "removed")][
        3:
    ] == [full_span, full_span, []]


@pytest.mark.parametrize(
    "text",
    [
        "".join(f"这是第{number}句话。" for number in range(10)),
        "We came. We saw. We left.",
    ],
)
def test_empties_exact_duplicate_with_short_sentences(spark, text):
    assert collect_by_doc_id(
        remove_repeated_spans(documents(spark, [text, text])), "text"
    ) == [text, ""]


def test_removes_embedded_passage_only_at_sentence_boundaries(spark):
    passage = generate_prose(56, 1)
    unpunctuated = " ".join(words(60, 2))
    texts = [
        f"{word} {part[:-1]} {word}."
        for part in (passage, unpunctuated)
        for word in ("first", "second")
    ]
    first, *_, last = SENTENCE_PATTERN.findall(texts[1])
    assert collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts)), "text"
    ) == [texts[0], first + last, *texts[2:]]


def test_removes_complete_sentence_at_any_offset_in_passage_over_fifty_words(spark):
    texts, expected = [], []
    for offset in range(1, 31):
        passage_words = words(51, offset)
        head, middle, tail = (
            " ".join(passage_words[a:b])
            for a, b in ((0, offset), (offset, offset + 20), (offset + 20, 51))
        )
        texts += [
            f"{word} {head}. {middle}. {tail} {word}." for word in ("first", "second")
        ]
        expected += [texts[-2], f"second {head}. {tail} second."]
    assert (
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "text")
        == expected
    )


def test_keeps_repeated_fifty_word_sentence_when_context_differs(spark):
    texts = [
        f"{generate_prose(35, seed)} {' '.join(words(50, 9))}. {generate_prose(35, seed + 2)}"
        for seed in (1, 2)
    ]
    assert (
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "text")
        == texts
    )


def test_deduplicates_within_long_document(spark):
    (text,) = collect_by_doc_id(
        remove_repeated_spans(documents(spark, [f"{generate_prose(70, 8)} " * 3_000])),
        "text",
    )
    assert text == f"{generate_prose(70, 8)} "
