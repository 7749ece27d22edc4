"""Splitting words into more frequent parts that encode to the same token ids.

A tokenizer that folds case and splits on punctuation treats ``River,`` as ``river`` followed by ``,``. In prose, about
40% of distinct words are such variants of another word and do not need to be encoded separately.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters from the Latin, Greek and Cyrillic Unicode blocks. None of them is a combining character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class WordSplitter:
    """Splits plain words (letters with optional trailing ASCII punctuation) at the tokenizer's own boundaries.

    The tokenizer's normaliser and pre-tokenizer are probed to find which letters and punctuation marks they split
    between, and whether they fold case. Splitting is disabled if any added token could occur inside a plain word.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def splits_between(left: str, right: str) -> bool:
            return _pieces(tokenizer, left + right) == _pieces(
                tokenizer, left
            ) + _pieces(tokenizer, right)

        self.marks = "".join(
            mark for mark in string.punctuation if splits_between("a", mark)
        )
        self.letters = "".join(
            letter
            for letter in _LETTERS
            if self.marks and splits_between(letter, self.marks)
        )
        self.folds_case = _pieces(tokenizer, string.ascii_uppercase) == _pieces(
            tokenizer, string.ascii_lowercase
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.is_active = bool(self.letters) and all(
            token.rstrip(self.marks).lstrip(self.letters) for token in added_tokens
        )

    def cut(self, words: pa.StringArray) -> pa.ListArray:
        """Split each word into two parts whose concatenated token ids equal the word's. The second may be empty."""
        stems, suffixes = words, pa.repeat("", len(words))
        if self.is_active:
            is_plain = pc.match_substring_regex(
                words, f"^[{self.letters}]+[{re.escape(self.marks)}]*$"
            )
            stripped = pc.ascii_rtrim(words, self.marks)
            stems = pc.if_else(
                is_plain,
                pc.ascii_lower(stripped) if self.folds_case else stripped,
                words,
            )
            suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, self.letters), "")
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        offsets = np.arange(0, len(interleaved_indices) + 1, 2, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([stems, suffixes]).take(interleaved_indices)
        )


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize the text, returning the pieces that the tokenizer's model encodes independently."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
