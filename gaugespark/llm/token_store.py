"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Per-document compression allows random access with a single seek, and the dictionary recovers the compression ratio
that short documents would otherwise lose. A store is a directory containing:

- ``dictionary.zstd``: trained on the serialised ids of a bounded sample of the documents;
- ``frames/``: shards of Zstandard frames, one per document, in ascending order of ``doc_id``;
- ``index/``: Parquet, with each document's shard, byte offset and length, and its token offset within the shard;
- ``shards/``: Parquet, with the number of tokens before each shard;
- ``manifest.json``: the dictionary's SHA-256 and the token id dtype. It is written last and marks the store complete.

Each task attempt writes a uniquely named shard, and Spark commits the index of only one attempt, so a lost executor
leaves at worst an orphaned file. The directory may be on any file system that PyArrow supports.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from gaugespark.llm.batches import (
    SLICE_BYTES,
    unpack_token_ids,
    apply_batch_udf,
    share,
    slices,
)
from gaugespark.llm.corpus import bounded_sample, sanitise_text
from gaugespark.llm.piece_cache import PieceCache
from gaugespark.llm.word_parts import WordSplitter
from gaugespark.scaling.joins import join_lookup

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        **dict.fromkeys(
            ("doc_id", "offset", "length", "start", "n_tokens"), pa.int64()
        ),
    }
)
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 20

# The trainer needs multiple samples, so ids are split into chunks sized so that this many fill a dictionary.
_PIECES_PER_DICTIONARY = 16

# Larger batches have a lower fraction of distinct words to encode.
_ENCODED_BYTES = 1 << 23
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL, _DIVIDER = 48, b" \x01 "

_WHITESPACE_PROBE_TEXT = "It's 12 o'clock,\tsaid  the\r\nCafé owner. \n"


class CorruptStoreError(ValueError):
    """Raised when a store's dictionary differs from the one used to compress its documents."""


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    dictionary_bytes: int = 1 << 16,
    dictionary_rows: int = 4_000,
) -> None:
    """Tokenize each ``text`` without truncation or special tokens, append ``end_id``, and write the ids to a new store.

    ``by_word`` requires a tokenizer that discards whitespace and never merges across it. Each worker then encodes a
    distinct word only once, which is much faster. The dictionary is trained on at most ``dictionary_rows`` chunks,
    sampled from any position in at most that many documents of any length.

    A null or empty text is stored as just ``end_id``. Every row is stored: null ids sort first, and duplicate ids are
    ordered by text. Empty input produces an empty store. Other columns are ignored.
    """
    filesystem, root = _resolve_filesystem(path)
    if filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(path)
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    serialiser = _TokenSerialiser(Tokenizer.from_file(tokenizer_path), end_id, by_word)
    serialiser_bc = share(spark, serialiser)

    dictionary = (
        _train_dictionary(texts, serialiser_bc, dictionary_bytes, dictionary_rows)
        if dictionary_bytes
        else b""
    )
    filesystem.create_dir(f"{root}/frames")
    _write_file(path, "dictionary.zstd", dictionary)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index = sorted_texts.mapInArrow(
        partial(_write_shard, path, serialiser_bc, dictionary),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{path}/index")

    # The unpartitioned window is safe because there is only one row per write task.
    shard_sizes = (
        _read_index(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.select("shard", token_offset.alias("before")).write.parquet(
        f"{path}/shards"
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": serialiser.id_type,
    }
    _write_file(
        path, "manifest.json", json.dumps({**manifest, "end_id": end_id}).encode()
    )


def read_token_store(
    spark: SparkSession, path: str, only: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the number of tokens before the document) and ``ids`` from a token store.

    If ``only`` is given, fetch just the frames for its ``doc_id`` values. If ``packed`` is set, return the ids as a
    binary string of little-endian unsigned 32-bit integers instead of an array.
    """
    manifest = json.loads(_read_file(path, "manifest.json"))
    dictionary = _read_file(path, "dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise CorruptStoreError(
            f"the dictionary in {path} does not have the hash in the manifest"
        )
    index = _read_index(spark, path)
    if only is not None:
        index = index.join(only.select("doc_id"), "doc_id", "left_semi")
    shards = spark.read.schema("shard string, before long").parquet(f"{path}/shards")
    global_index = join_lookup(index, shards, ["shard"]).withColumn(
        "start", col("before") + col("start")
    )
    # The index is much smaller than the frames, so Spark must not derive the partition count from its size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_index = global_index.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return sorted_index.mapInArrow(
        partial(_read_frames, path, dictionary, manifest["id_type"], packed), schema
    )


class _TokenSerialiser:
    """Serialises texts as token ids of the narrowest dtype that fits. Each worker keeps its own word cache."""

    def __init__(self, tokenizer: Tokenizer, end_id: int, by_word: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.by_word = by_word
        self.words = PieceCache(_WORD_CACHE_SIZE)
        self.cutter = WordSplitter(tokenizer)
        self.id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self.end = np.array([end_id], self.id_type).tobytes()
        if by_word and self._encode(_WHITESPACE_PROBE_TEXT).tobytes() != b"".join(
            map(self._encode, _WHITESPACE_PROBE_TEXT.split())
        ):
            raise ValueError(
                "this tokenizer's ids depend on white space, so it cannot encode word by word"
            )

    def serialise(self, texts: pa.StringArray) -> pa.BinaryArray:
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            ids_per_word = self.words.encode(
                self.cutter.cut(dict_encoded.dictionary), self._encode_words
            )
            ids = pc.binary_join(
                pa.ListArray.from_arrays(
                    words.offsets, ids_per_word.take(dict_encoded.indices)
                ),
                b"",
            )
        else:
            ids = pa.array(
                [self._encode(text).tobytes() for text in texts.to_pylist()],
                pa.binary(),
            )
        return pc.binary_join_element_wise(ids, self.end, b"")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches to amortise per-call overhead, splitting the output on a rare separator token."""
        separator_ids = self._encode(_DIVIDER.decode())
        packed = []
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._encode(_DIVIDER.join([*batch, b""]).decode())
            ends = (
                ids.itemsize * np.flatnonzero(ids[:, None] == separator_ids)
            ).tolist()
            if len(separator_ids) == 1 and len(ends) == len(batch):
                buffer, starts = ids.tobytes(), [
                    0,
                    *(end + ids.itemsize for end in ends),
                ]
                packed += [buffer[start:end] for start, end in zip(starts, ends)]
            else:
                packed += [self._encode(word.decode()).tobytes() for word in batch]
        return packed


def _train_dictionary(
    texts: DataFrame, serialiser: Broadcast, dictionary_bytes: int, max_samples: int
) -> bytes:
    """Train a Zstandard dictionary on sampled token ids, or use the raw samples if they fit in ``dictionary_bytes``."""
    chunk_bytes = 4 * max(dictionary_bytes // (4 * _PIECES_PER_DICTIONARY), 1)

    def serialise_to_chunks(batch: pa.Array) -> pa.Array:
        serialised = serialiser.value.serialise(batch).to_pylist()
        return pa.array(
            [
                [
                    ids[start : start + chunk_bytes]
                    for start in range(0, len(ids), chunk_bytes)
                ]
                for ids in serialised
            ]
        )

    chunks = bounded_sample(texts, max_samples).select(
        apply_batch_udf(serialise_to_chunks, pa.list_(pa.binary()), col("text")).alias(
            "pieces"
        )
    )
    sampled_chunks = (
        chunks.select(explode("pieces").alias("piece"))
        .orderBy(xxhash64("piece"), "piece")
        .limit(max_samples)
    )
    samples = sampled_chunks.toArrow()["piece"].to_pylist()
    if sum(map(len, samples)) <= dictionary_bytes:
        return b"".join(samples)
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _write_shard(
    path: str,
    serialiser: Broadcast,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a shard and yield their index entries."""
    struct_batches = (
        batch.select(["text", "doc_id"]).to_struct_array() for batch in batches
    )
    chunks = (
        chunk.flatten()
        for batch in struct_batches
        for chunk in slices(batch, _ENCODED_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, root = _resolve_filesystem(path)
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    bytes_per_id = np.dtype(serialiser.value.id_type).itemsize
    byte_offset = 0
    token_offset = 0
    with filesystem.open_output_stream(
        f"{root}/frames/{shard}", compression=None, buffer_size=SLICE_BYTES
    ) as sink:
        for texts, doc_ids in chain([first_chunk], chunks):
            entries = []
            for ids, doc_id in zip(
                serialiser.value.serialise(texts).to_pylist(), doc_ids.to_pylist()
            ):
                length, n_tokens = (
                    sink.write(compressor.compress(ids)),
                    len(ids) // bytes_per_id,
                )
                entries.append(
                    (shard, doc_id, byte_offset, length, token_offset, n_tokens)
                )
                byte_offset, token_offset = (
                    byte_offset + length,
                    token_offset + n_tokens,
                )
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _read_frames(
    path: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch and decompress the frames for the given index entries, coalescing nearby frames into a single read."""
    filesystem, root = _resolve_filesystem(path)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (shard, _), group in groupby(
        entries, lambda entry: (entry["shard"], entry["offset"] // _READ_BYTES)
    ):
        block_entries = list(group)
        block_offset = block_entries[0]["offset"]
        with filesystem.open_input_file(f"{root}/frames/{shard}") as source:
            block = source.read_at(
                block_entries[-1]["offset"]
                + block_entries[-1]["length"]
                - block_offset,
                block_offset,
            )
        frames = (
            block[
                entry["offset"]
                - block_offset : entry["offset"]
                - block_offset
                + entry["length"]
            ]
            for entry in block_entries
        )
        ids = [
            np.frombuffer(decompressor.decompress(frame), id_type)
            .astype("<u4")
            .tobytes()
            for frame in frames
        ]
        index_columns = {
            name: pa.array([entry[name] for entry in block_entries], pa.int64())
            for name in ("doc_id", "start")
        }
        yield pa.record_batch(
            {
                **index_columns,
                "ids": pa.array(ids, pa.binary()) if packed else unpack_token_ids(ids),
            }
        )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI (not percent-encoded) to a file system and the path within it."""
    return fs.FileSystem.from_uri(
        quote(path, safe=":/@") if urlsplit(path).scheme else os.path.abspath(path)
    )


def _write_file(path: str, name: str, content: bytes) -> None:
    filesystem, root = _resolve_filesystem(path)
    with filesystem.open_output_stream(f"{root}/{name}", compression=None) as sink:
        sink.write(content)


def _read_file(path: str, name: str) -> bytes:
    filesystem, root = _resolve_filesystem(path)
    with filesystem.open_input_file(f"{root}/{name}") as source:
        return source.read()
