"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts at every sentence. Only span hashes and offsets are shuffled: an aggregation finds the first document for
each duplicate hash, and the sentences covered by every other occurrence are removed. Map-side aggregation avoids skew,
so even a passage shared by a third of the corpus is never collected in a single task.

A long passage may have fewer complete sentences than a span, so each sentence is also hashed with its left context and
with its right context. Wherever it falls in such a passage, at least half of the remaining words are on one side of it.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from gaugespark.llm.batches import apply_row_udf, apply_batch_udf
from gaugespark.llm.corpus import sanitise_text
from gaugespark.llm.shingles import combine_hashes
from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.scaling.sieve import KeyBloomFilter

# A sentence ends at a newline or at terminal punctuation followed by whitespace, and includes trailing whitespace.
_SENTENCE_PATTERN = re.compile(
    r"\S(?:[^.!?\n。！？]++|[.!?]++(?![\"')\]”’]*+(?:\s|\Z)))*+[.!?。！？]*+[\"')\]”’]*+\s*+"
)

_FEW_HOLDERS, _HOT_SPANS = 100, 200_000

# Base of the polynomial rolling hash over words. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))

_SPAN_TYPE = pa.struct(
    {"hash": pa.int64(), "start": pa.int32(), "end": pa.int32(), "again": pa.bool_()}
)
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_spans(
    docs: DataFrame, span_sentences: int = 4, passage_words: int = 51
) -> DataFrame:
    """Remove every sentence in a duplicate span from ``text``, and list the removed ranges in ``removed``.

    A span is ``span_sentences`` consecutive complete sentences of any length, or the whole text if it has fewer. Spans
    are compared after normalising case and whitespace. The first occurrence, by ``doc_id`` and then by position, is
    kept. Each range has a ``start`` and an exclusive ``end``, in code points of the original text.

    A repeated passage of at least ``passage_words`` words has all its complete sentences removed, however few. To do
    this, a sentence is also removed if it occurred earlier with the same left or right context, covering at least half
    the words it needs to reach ``passage_words``. Sentences are never split, so a passage without a complete one stays.

    All rows are preserved, even if their text becomes empty, as are all columns except an existing ``removed``. Null or
    blank texts and rows with a null id are unchanged. Duplicates within a text are also removed, even in very long
    ones. Rows that share an id are edited by their own spans and are not deduplicated against each other. Empty input
    produces empty output.
    """
    if span_sentences < 1:
        raise ValueError("a span needs a sentence")
    if passage_words < 1:
        raise ValueError("a passage needs a word")
    join_keys = ["doc_id", "version"]
    rows = docs.select(
        "doc_id", F.hash("text").alias("version"), struct("*").alias("row")
    )
    span_params = span_sentences, passage_words
    spans_col = apply_batch_udf(
        lambda texts: _extract_spans(texts, *span_params),
        pa.list_(_SPAN_TYPE),
        sanitise_text("row.text"),
    )
    doc_spans = rows.filter(col("doc_id").isNotNull()).select(
        *join_keys, spans_col.alias("spans")
    )
    spans = materialize_as_table(doc_spans).select(*join_keys, inline("spans"))
    cuts = (
        _find_duplicate_spans(spans)
        .groupBy(*join_keys)
        .agg(sort_array(collect_set(struct("start", "end"))).alias("cuts"))
    )

    # Only send texts with spans to remove to the Python UDF.
    udf_input = struct(
        when(col("cuts").isNotNull(), sanitise_text("row.text")).alias("text"), "cuts"
    )
    edited = rows.join(cuts, join_keys, "left").select(
        "row",
        apply_row_udf(
            lambda kwargs: _remove_spans(**kwargs), _EDIT_RESULT_TYPE, udf_input
        ).alias("edit"),
    )
    row = col("row").withField("text", coalesce("edit.text", "row.text"))
    return edited.select(
        row.withField("removed", col("edit.removed")).alias("row")
    ).select("row.*")


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that occur earlier in the same document or in a document with a lower id.

    The most frequent hashes go through a bounded broadcast join so that they cannot skew the shuffle join. A Bloom
    filter also drops most unique hashes before that join.
    """
    distinct_spans = spans.filter("NOT again")
    hash_stats = distinct_spans.groupBy("hash").agg(
        F.min("doc_id").alias("first"), count("*").alias("holders")
    )
    duplicate_hashes = materialize_as_table(hash_stats.filter("holders > 1"))
    hot_hashes = (
        duplicate_hashes.filter(col("holders") > _FEW_HOLDERS)
        .orderBy(desc("holders"), "hash")
        .limit(_HOT_SPANS)
    )
    hot, cold = (
        distinct_spans.join(broadcast(hot_hashes), "hash", how)
        for how in ("inner", "left_anti")
    )
    candidates, _ = KeyBloomFilter(
        duplicate_hashes.select("hash"), duplicate_hashes.count()
    ).split(cold)
    cross_doc_duplicates = hot.unionByName(
        candidates.join(duplicate_hashes, "hash")
    ).filter("doc_id > first")
    return cross_doc_duplicates.select(*spans.columns).union(spans.filter("again"))


def _extract_spans(
    texts: pa.Array, span_sentences: int, passage_words: int
) -> pa.ListArray:
    spans = [_spans(text, span_sentences, passage_words) for text in texts.to_pylist()]
    structs = pa.StructArray.from_arrays(
        [np.concatenate(field) for field in zip(*spans)], type=_SPAN_TYPE
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(len(hashes) for hashes, *_ in spans)], dtype=np.int32), structs
    )


def _spans(
    text: str, span_sentences: int, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Return each span's hash, start and end, and whether it duplicates an earlier span in the same text."""
    sentences = _SENTENCE_PATTERN.findall(text)
    normalised = [" ".join(sentence.lower().split()).encode() for sentence in sentences]
    sentence_hashes = np.fromiter(map(xxh3_64_intdigest, normalised), np.uint64)
    offsets = np.cumsum(
        [len(text) - len(text.lstrip()), *map(len, sentences)], dtype=np.int32
    )
    width = max(min(span_sentences, len(sentences)), 1)
    n_spans = len(sentences) - width + 1
    span_hashes = combine_hashes(
        [sentence_hashes[shift : shift + n_spans] for shift in range(width)]
    )
    context_hashes, sentence_idx = _hash_with_context(
        normalised, sentence_hashes, passage_words
    )
    hashes = np.concatenate([span_hashes, context_hashes]).view(np.int64)
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return (
        hashes,
        np.append(offsets[:n_spans], offsets[sentence_idx]),
        np.append(offsets[width:], offsets[sentence_idx + 1]),
        is_duplicate,
    )


def _hash_with_context(
    sentences: list[bytes], sentence_hashes: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sentence with its context on each side that has enough words. Return hashes and sentence indices."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(map(bytes.split, sentences))),
        np.uint64,
    )
    bounds = np.cumsum([0, *(sentence.count(b" ") + 1 for sentence in sentences)])
    context_sizes = np.maximum(passage_words - np.diff(bounds) + 1, 0) // 2
    starts = np.array([bounds[:-1] - context_sizes, bounds[1:]])
    # A sentence with at least passage_words words needs no context and is emitted only once.
    sides, sentence_idx = np.nonzero(
        [
            (starts[0] >= 0) & (context_sizes > 0),
            starts[1] + context_sizes <= len(word_hashes),
        ]
    )
    context_starts = starts[sides, sentence_idx]
    prefix_sums = np.append(
        np.uint64(0),
        (word_hashes * np.full(len(word_hashes), _HASH_BASE).cumprod()).cumsum(),
    )
    inverse_powers = np.full(len(word_hashes) + 1, _HASH_BASE_INVERSE).cumprod()
    context_hashes = (
        prefix_sums[context_starts + context_sizes[sentence_idx]]
        - prefix_sums[context_starts]
    ) * inverse_powers[context_starts]
    return (
        combine_hashes(
            [sentence_hashes[sentence_idx], context_hashes, sides.astype(np.uint64)]
        ),
        sentence_idx,
    )


def _remove_spans(text: str | None, cuts: list[dict] | None) -> dict:
    """Merge overlapping or adjacent ranges in the sorted ``cuts`` and remove them from the text."""
    removed: list[dict] = []
    for cut in cuts or []:
        if removed and cut["start"] <= removed[-1]["end"]:
            removed[-1]["end"] = max(removed[-1]["end"], cut["end"])
        else:
            removed.append(cut)
    retained_ranges = zip(
        [0, *(cut["end"] for cut in removed)],
        [*(cut["start"] for cut in removed), None],
    )
    return {
        "text": text and "".join(text[start:end] for start, end in retained_ranges),
        "removed": removed,
    }
