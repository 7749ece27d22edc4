"""Predefined corpus queries with the signature ``(spark, data_dir)``. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from gaugespark.llm import byte_bpe
from gaugespark.llm.corpus import is_held_out, read_corpus_table, get_tokenizer_path
from gaugespark.llm.decontamination import flag_contamination
from gaugespark.llm.language_id import fit_language_model, identify_language
from gaugespark.llm.licenses import scan_licenses
from gaugespark.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from gaugespark.llm.personal_data import BASE_KINDS, find_personal_data
from gaugespark.llm.repeated_spans import remove_repeated_spans
from gaugespark.llm.token_store import read_token_store, write_token_store
from gaugespark.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugespark.llm.url_filter import fit_url_model, classify_urls, label_by_rules
from gaugespark.llm.url_rules import ALLOW, BLOCK, Rule
from gaugespark.sources.folders import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Crawl policy: allow and block rules by domain and path prefix.
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference query for the rule-based part of url_verdicts. The verdict is null where the model decides.
URL_RULINGS_SQL = """
WITH parts AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM (SELECT page_id, regexp_extract(ifnull(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages)
), rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% five-word shingle similarity, and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and count the spans and characters removed per document."""
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("removed").cast("long").alias("n_removed_spans"),
        removed_chars.alias("n_removed_chars"),
        "text",
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, the most restrictive one, and the matching sentence ids."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    list_cols = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", "license", "category", *list_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a scratch store, then read back each document's token offset, length and checksum."""
    store_path = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir),
        store_path,
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
        by_word=True,
    )
    return read_token_store(spark, store_path, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the crawl policy, falling back to a model trained on rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(label_by_rules(pages, URL_RULES)), URL_RULES
    ).drop("url")
