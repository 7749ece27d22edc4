"""Regex pre-tokenization that matches tiktoken's Unicode letter and digit classes.

Each Unicode version adds letters, and the ``regex`` package adopts them before tiktoken does. Models were trained with
those letters split off as symbols, so the same split is needed to produce matching token ids.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNICODE_CATEGORY_PATTERN = regex.compile(r"\\p\{[LN][a-z]?\}")


@dataclass(frozen=True)
class SplitPattern:
    """A split pattern with a ``plain`` fast path and a slower ``narrowed`` variant for texts that match ``newer``."""

    plain: regex.Pattern
    narrowed: regex.Pattern
    newer: str | None

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Return all matches in each text. ``texts`` must be non-empty and contain no nulls."""
        has_newer = (
            pc.match_substring_regex(texts, self.newer).to_pylist()
            if self.newer
            else [False] * len(texts)
        )
        matches = [
            pa.array(
                (self.narrowed if use_narrowed else self.plain).findall(
                    text, concurrent=False
                ),
                pa.string(),
            )
            for text, use_narrowed in zip(texts.to_pylist(), has_newer)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, matches)], dtype=np.int32),
            pa.concat_arrays(matches),
        )


def compile_split_pattern(pattern: str) -> SplitPattern:
    """Compile a pattern, restricting its letter and number categories to the characters that tiktoken recognises."""
    plain = regex.compile(pattern)
    newer_class = _build_newer_unicode_class()
    if newer_class is None:
        return SplitPattern(plain, plain, None)
    narrowed = _UNICODE_CATEGORY_PATTERN.sub(
        lambda category: f"[{category[0]}--{newer_class}]", pattern
    )
    return SplitPattern(plain, regex.compile(narrowed, regex.VERSION1), newer_class)


@cache
def _build_newer_unicode_class() -> str | None:
    """Return a character class of letters and digits recognised by ``regex`` but not tiktoken, or None if empty."""
    regex_chars = "".join(
        regex.findall(_LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    # With only single-byte tokens, an encoding returns exactly the bytes that its pattern matches.
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "matcher",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    newer_chars = sorted(
        set(regex_chars) - set(bytes(matcher.encode_ordinary(regex_chars)).decode())
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(newer_chars), lambda entry: ord(entry[1]) - entry[0]
        )
    )
    return (
        f"[{''.join(f'{run[0][1]}-{run[-1][1]}' for run in runs)}]"
        if newer_chars
        else None
    )
