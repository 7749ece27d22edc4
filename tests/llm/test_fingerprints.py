from __future__ import annotations

from statistics import mean
from struct import pack

import pytest
from xxhash import xxh64_intdigest

from gaugespark.llm.fingerprints import Fingerprinter, add_fingerprints
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, collect_by_doc_id, words


def compute_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> list[float]:
    indexed_pairs = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "doc_id long, a string, b string")
    fingerprints_df = pairs_df.withColumns(
        {col_name: fingerprinter.of(col_name) for col_name in "ab"}
    )
    return collect_by_doc_id(
        fingerprints_df.withColumn("likeness", fingerprinter.likeness("a", "b")),
        "likeness",
    )


@pytest.mark.parametrize("shape", [Fingerprinter(), Fingerprinter(bins=512, bits=1)])
@pytest.mark.parametrize("shingles", [4, 40, 2_000])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(
    spark, shape, shingles
):
    offset = shingles // 4
    samples = (words(shingles + 4 + offset, seed) for seed in range(40))
    estimates = compute_similarities(
        spark,
        shape,
        [(" ".join(tokens[:-offset]), " ".join(tokens[offset:])) for tokens in samples],
    )
    assert mean(estimates) == pytest.approx(0.6, abs=0.025)
    assert max(abs(estimate - 0.6) for estimate in estimates) < 0.2


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [(f"a{i}", f"b{i}") for i in range(100)] + [(None, "word")]
    assert max(compute_similarities(spark, Fingerprinter(), pairs)) < 0.08


def test_equal_texts_have_equal_fingerprints(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("Two  words\n", "two words"),
    ]
    assert set(compute_similarities(spark, Fingerprinter(), pairs)) == {1.0}
    assert set(
        map(
            len,
            collect_by_doc_id(
                add_fingerprints(documents(spark, EDGE_CASE_TEXTS)), "fingerprint"
            ),
        )
    ) == {256}


def spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def bin_by_bin(text: str | None) -> str:
    tokens = (text or "").lower().encode().split()
    min_hashes = {}
    for shingle_hash in sorted(
        spark_hash(*tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
    ):
        min_hashes.setdefault(shingle_hash >> 56 & 255, shingle_hash)
    hex_digits = ""
    for bin_id in range(256):
        probes = [
            spark_hash(pack("<i", bin_id), pack("<i", -attempt)) >> 56 & 255
            for attempt in range(1, 13)
        ]
        fallback_bins = sorted(
            min_hashes,
            key=lambda candidate: spark_hash(pack("<i", bin_id), pack("<i", candidate)),
        )
        source_bin = next(
            candidate
            for candidate in [bin_id, *probes, *fallback_bins]
            if candidate in min_hashes
        )
        hex_digits += f"{spark_hash(pack('<q', min_hashes[source_bin]), pack('<i', bin_id)) & 15:x}"
    return hex_digits


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        " \n",
        "Two  Words",
        *(" ".join(words(size, size)) for size in (5, 9, 60, 400, 3_000)),
    ]
    assert collect_by_doc_id(
        add_fingerprints(documents(spark, texts)), "fingerprint"
    ) == list(map(bin_by_bin, texts))
