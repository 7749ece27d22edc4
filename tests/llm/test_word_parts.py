from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gaugespark.llm import queries
from gaugespark.llm.corpus import get_tokenizer_path
from gaugespark.llm.word_parts import WordSplitter


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


def split_words(tokenizer: Tokenizer, words: list[str]) -> list[list[str]]:
    return WordSplitter(tokenizer).cut(pa.array(words, pa.string())).to_pylist()


def test_case_and_punctuation_variants_share_stem(tokenizer):
    assert split_words(tokenizer, ["Café,", "café", "CAFé?!"]) == [
        ["café", ","],
        ["café", ""],
        ["café", "?!"],
    ]
    assert split_words(tokenizer, []) == []


def test_edge_case_words_are_not_split(tokenizer):
    # A dotted capital I case-folds to a letter plus a combining mark, and only lowercase j has a precomposed caron form.
    words = ["", "...", "It's", "A1.", "<|ENDOFTEXT|>", "İ.", "J̌."]
    assert split_words(tokenizer, words) == [[word, ""] for word in words]


def test_splitting_preserves_token_ids(tokenizer):
    rng = random.Random(3)
    letters = [
        *string.ascii_letters * 20,
        *map(chr, range(0xA1, 0x560)),
        "<|endoftext|>",
    ]
    words = [f"A{letter}{suffix}" for letter in letters for suffix in ("", ".", "'")]
    words += [
        "".join(rng.choices(letters, k=4) + rng.choices(string.punctuation, k=n % 4))
        for n in range(8_000)
    ]

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    assert [
        encode(stem) + encode(suffix) for stem, suffix in split_words(tokenizer, words)
    ] == list(map(encode, words))


def test_preserves_case_for_case_sensitive_tokenizer(tokenizer):
    tokenizer.normalizer = normalizers.NFC()
    assert split_words(tokenizer, ["River,"]) == [["River", ","]]


def test_keeps_punctuation_attached_for_whitespace_pre_tokenizer(tokenizer):
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert split_words(tokenizer, ["river,"]) == [["river,", ""]]


@pytest.mark.parametrize("token", ["River", "r,", ","])
def test_added_token_that_can_match_within_words_disables_splitting(tokenizer, token):
    tokenizer.add_special_tokens([token])
    assert split_words(tokenizer, ["River,"]) == [["River,", ""]]
