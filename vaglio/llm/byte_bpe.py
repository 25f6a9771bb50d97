"""Byte-level BPE encoding and decoding of whole tables.

Texts repeat their words, so each distinct word of the corpus is encoded once. The texts are cut
into pre-tokens and stored, block by block of documents, as a word list and the places of its
words. The word lists meet in one shuffle by word, which encodes every distinct word once; the
ids go back to their blocks and are put in the order of the places. The blocks are stored in
buckets, so that only word lists and ids are moved, never the texts. Decoding looks ids up in
the vocabulary's table of token bytes.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.common import small_batches, table
from vaglio.session import run_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary splits texts before it merges bytes; (?U) makes \s any Unicode white space.
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A block ends at so many documents, or with the batch that brings it to so many bytes of words.
BLOCK_ROWS, BLOCK_BYTES = 4_000, 48 << 20

#: Encoded words that a task remembers, at most.
REMEMBERED = 400_000

_BLOCKS = "block long, part int, places binary, lengths binary, words binary, doc_ids array<long>, counts array<int>"


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The content of a vocabulary file: one base64 token and its id a line. The folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def ranks_of(content: bytes) -> dict[bytes, int]:
    """Each token of a vocabulary file with its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=2)
def _merger(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks_of(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> pa.Array:
    ranks = ranks_of(content)
    known = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        known[rank] = token
    return pa.array(known, pa.large_binary())


def _pack(places: np.ndarray) -> bytes:
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _word_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """From doc_id and an array of words per document: the word list of each block in parts, then its documents."""
    names = [x.split()[0] for x in _BLOCKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def gathered() -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= BLOCK_ROWS or sum(x.nbytes for x in waiting) >= BLOCK_BYTES:
                yield pa.concat_batches(waiting)
                waiting.clear()
        if waiting:
            yield pa.concat_batches(waiting)

    for whole in gathered():
        for first in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(first, BLOCK_ROWS)
            block = uuid.uuid4().int >> 65
            lists = batch.column(1)
            coded = lists.flatten().dictionary_encode()
            found, places = coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy(zero_copy_only=False)
            # frequent words get small places, which pack well
            order = np.argsort(-np.bincount(places, minlength=len(found)), kind="stable")
            place = np.empty(len(found), dtype=np.int64)
            place[order] = np.arange(len(found))
            part = np.array([crc32(word) for word in found.to_pylist()], dtype=np.int64)[order] % parts
            by_part = np.argsort(part, kind="stable")
            rows = []
            for own in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1) if len(by_part) else []:
                words = found.take(pa.array(order[own])).to_pylist()
                rows.append((block, int(part[own[0]]), _pack(own), _pack(np.array([len(w) for w in words])), zstandard.compress(b"".join(words), 3), None, None))
            rows.append((block, None, _pack(place[places]), None, None, batch.column(0).to_pylist(), lists.value_lengths().fill_null(0).to_pylist()))
            done = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
            del coded, found, places, rows
            yield done
        pa.default_memory_pool().release_unused()


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every row of ``documents``; ids are little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens: a string that looks like one is plain text.
    Null counts as empty. Repeated rows give repeated results, other columns are ignored.
    """
    small_batches(documents.sparkSession)
    spark = documents.sparkSession
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cut = own.select("doc_id", F.regexp_extract_all("text", F.lit(SPLIT), F.lit(0)).alias("words"))
    name = f"word_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = cut.mapInArrow(lambda batches: _word_blocks(batches, buckets), _BLOCKS).write.format("parquet").option("path", run_dir(spark, "word_blocks"))
    stored.bucketBy(buckets, "block").saveAsTable(name)
    blocks = spark.table(name)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = _merger(ranks).encode_ordinary
        known: dict[bytes, bytes] = {}
        for batch in batches:
            lengths, ids = [], []
            for sizes, data in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                data, at, found = zstandard.decompress(data), 0, []
                for size in _unpack(sizes).tolist():
                    word = data[at : at + size]
                    at += size
                    if (own := known.get(word)) is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        own = known[word] = np.array(merge(word.decode()), dtype="<u4").tobytes()
                    found.append(own)
                lengths.append(_pack(np.array([len(x) for x in found])))
                ids.append(_pack(np.frombuffer(b"".join(found), dtype="<u4")))
            columns = [batch.column(0), batch.column(1), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "places", "lengths", "ids"])

    # all copies of a word, from whichever block, lie in the same part
    listed = blocks.filter("part is not null").repartition("part").select("block", "places", "lengths", "words")
    word_ids = listed.mapInArrow(encode_words, "block long, places binary, lengths binary, ids binary")

    def assemble(words: pa.Table, texts: pa.Table) -> pa.Table:
        joined = lambda name: np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words.column(name).to_pylist())])
        ends = np.concatenate([[0], np.cumsum(joined("lengths"), dtype=np.int64)])
        data = pa.py_buffer(joined("ids").astype("<u4").tobytes())
        ids = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data]).take(pa.array(np.argsort(joined("places"))))
        parts = []
        for doc_ids, counts, places in zip(*(texts.column(c).to_pylist() for c in ("doc_ids", "counts", "places"))):
            ordered = ids.take(pa.array(_unpack(places)))
            ends = np.frombuffer(ordered.buffers()[1], dtype=np.int64)[: len(ordered) + 1] if len(ordered) else np.zeros(1, dtype=np.int64)
            offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
            whole = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), ordered.buffers()[2] if len(ordered) else pa.py_buffer(b"")])
            parts.append(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(np.diff(offsets) // 4), "ids": whole.cast(pa.binary())}))
        return pa.concat_tables(parts) if parts else pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})

    texts = blocks.filter("part is null").select("block", "doc_ids", "counts", "places")
    return word_ids.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(assemble, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Every row of ``encoded`` with ``decoded``, the bytes of its ``ids``; null ids give no bytes."""
    names = encoded.columns
    at = names.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _token_bytes(ranks)
        for batch in batches:
            texts = []
            for ids in batch.column(at):
                pieces = known.take(pa.array(np.frombuffer(ids.as_py() or b"", dtype="<u4")))
                data = pieces.buffers()[2] if len(pieces) else None
                texts.append(data.to_pybytes()[: pieces.nbytes and np.frombuffer(pieces.buffers()[1], dtype=np.int64)[len(pieces)]] if data else b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in encoded.dtypes) + ", decoded binary")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(tokenizer_dir)
    found = decode(encode(table(spark, source_dir, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
