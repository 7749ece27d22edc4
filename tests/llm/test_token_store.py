from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pytest
import zstandard
from tokenizers import Tokenizer

from gaugespark.llm import queries
from gaugespark.llm.corpus import read_corpus_table, get_tokenizer_path
from gaugespark.llm.token_store import (
    CorruptStoreError,
    read_token_store,
    write_token_store,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
    rows,
)


def reference_token_ids(
    name: str, texts: list[str | None], eos_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(queries.WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, name, by_word, end_id):
    rng = random.Random(5)
    fragments = [*"aΣς'st 1\n\t\x0b\x1c\x85\xa0́語.", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    store_path = str(tmp_path / "token store")
    docs = rows(
        spark, [(1_000 * index - 5_000, text) for index, text in enumerate(texts)]
    )
    write_token_store(docs, store_path, get_tokenizer_path(name), end_id, by_word)
    result = read_token_store(spark, store_path).cache()
    expected = reference_token_ids(name, texts, end_id)
    assert collect_by_doc_id(result, "ids") == expected
    assert collect_by_doc_id(result, "start") == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert collect_by_doc_id(
        read_token_store(spark, store_path, only=rows(spark, [(4_000, "")])), "ids"
    ) == [expected[9]]


def test_dictionary_improves_compression_of_short_documents_and_is_validated(
    spark, tmp_path
):
    docs = documents(spark, [generate_prose(20, seed) for seed in range(1_500)])
    tokenizer_path = get_tokenizer_path(queries.WORD_TOKENIZER)
    for size in (0, 16_384):
        write_token_store(
            docs, str(tmp_path / str(size)), tokenizer_path, 2, dictionary_bytes=size
        )
    bytes_without_dict, bytes_with_dict = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{size}/frames/*"))
        for size in (0, 16_384)
    )
    assert bytes_with_dict < 0.8 * bytes_without_dict

    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path / "0"), tokenizer_path, 2)
    # Deliberately corrupt the dictionary file.
    (tmp_path / "0" / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(CorruptStoreError):
        read_token_store(spark, str(tmp_path / "0"))


def test_trains_dictionary_from_few_long_documents(spark, tmp_path):
    texts = [generate_prose(9_000, seed) for seed in range(3)]
    store_path = str(tmp_path)
    write_token_store(
        documents(spark, texts),
        store_path,
        get_tokenizer_path(queries.WORD_TOKENIZER),
        2,
        by_word=True,
    )
    assert (
        zstandard.ZstdCompressionDict(
            (tmp_path / "dictionary.zstd").read_bytes()
        ).dict_id()
        > 0
    )
    assert collect_by_doc_id(
        read_token_store(spark, store_path), "ids"
    ) == reference_token_ids(queries.WORD_TOKENIZER, texts)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            documents(spark, ["a"]),
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_query_returns_token_id_checksums(spark, small_dir):
    ids = reference_token_ids(
        queries.WORD_TOKENIZER,
        collect_by_doc_id(read_corpus_table(spark, small_dir), "text"),
    )
    expected = [zlib.crc32(struct.pack(f"<{len(row)}I", *row)) for row in ids]
    assert (
        collect_by_doc_id(queries.token_store_round_trip(spark, small_dir), "ids_crc32")
        == expected
    )
