from __future__ import annotations

import hashlib
import random
import sys
from itertools import batched

import pytest
import regex
import tiktoken

from gaugespark.llm import byte_bpe, queries
from gaugespark.llm.corpus import read_corpus_table, get_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encode_matches_tiktoken_and_round_trips(spark, ranks, library):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("aab e'st\n 1é語🙂-", k=rng.randint(1, 80)))
        for _ in range(500)
    ]
    bucket_boundary_texts = [
        "".join(rng.choices("aethn", k=size))
        for size in (2, 3, 16, 17, 255, 256, 257, 3_000)
    ]
    tied_rank_texts = ["a" * size for size in range(1, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *bucket_boundary_texts,
        *tied_rank_texts,
        generate_prose(500, 1),
        "<|endoftext|>",
    ]
    result_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, texts), ranks), ranks
    ).cache()
    assert collect_by_doc_id(result_df, "ids") == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert collect_by_doc_id(result_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_encode_matches_tiktoken_for_all_assigned_code_points(spark, ranks, library):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f" the{character}'s 1{character}" for character in batch)
        for batch in batched(assigned_chars, 500)
    ]
    result_df = byte_bpe.encode(documents(spark, texts), ranks)
    assert collect_by_doc_id(result_df, "ids") == list(
        map(library.encode_ordinary, texts)
    )


def test_decode_returns_null_for_unknown_token_ids(spark, ranks):
    id_lists = [None, [], [ranks[b"a"]], [-1], [len(ranks)], [1, None]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert collect_by_doc_id(byte_bpe.decode(encoded_df, ranks), "decoded") == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_decode_overwrites_existing_column_and_handles_empty_input(spark, ranks):
    encoded_df = spark.createDataFrame(
        [([ranks[b"a"]], "mine")] * 2, "ids array<int>, decoded string"
    )
    assert (
        list(map(tuple, byte_bpe.decode(encoded_df, ranks).collect()))
        == [([ranks[b"a"]], b"a")] * 2
    )
    assert byte_bpe.decode(encoded_df.filter("decoded = ''"), ranks).collect() == []


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(documents(spark, ["a"]), {b"a": 0})


def test_round_trip_query_hashes_token_ids(spark, small_dir, library):
    id_lists = map(
        library.encode_ordinary,
        collect_by_doc_id(read_corpus_table(spark, small_dir), "text"),
    )
    expected = [
        hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in id_lists
    ]
    assert (
        collect_by_doc_id(queries.byte_bpe_round_trip(spark, small_dir), "ids_sha256")
        == expected
    )
