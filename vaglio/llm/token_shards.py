"""Token shards in training order.

A keyed Feistel permutation of the range of document ids gives every document its slot in the
training order; a value that falls outside the range walks on along its cycle until it is back
inside. The order depends on the ids and the key alone, so it needs no sort and can be worked
out again anywhere. Each range of slots becomes one shard: its documents are encoded in order
and packed into rows of a fixed number of token ids, so a reader can start at any row.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.byte_bpe import ranks_of, read_ranks
from vaglio.llm.common import saved, small_batches, table
from vaglio.llm.word_hashes import mix
from vaglio.session import run_dir

#: Token ids in a row of a shard.
ROW_TOKENS = 1024
#: Documents in a shard, about.
SHARD_DOCUMENTS = 10_000
ROUNDS = 4
#: How texts are split before bytes are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

INDEX = "doc_id long, slot long, shard long, path string, first_token long, n_tokens long"


def permuted(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of the numbers below ``size``, applied to ``values``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        return left << half | right

    out = once(values.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = once(out[outside])
    return out


def training_slots(doc_id: Column, least: int, size: int, key: int) -> Column:
    """The slot of each id in a range of ``size`` ids from ``least`` on; null for null."""

    @F.pandas_udf("long")
    def slots(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = pd.Series(pd.array([pd.NA] * len(ids), dtype="Int64"))
        if known.any():
            offsets = ids[known].astype("int64").to_numpy().astype(np.uint64) - np.uint64(least % (1 << 64))
            out[known] = permuted(offsets, size, key).astype(np.int64)
        return out

    return slots(doc_id)


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_shards(documents: DataFrame, folder: str, ranks: bytes, key: int = 1) -> DataFrame:
    """Encode every row of ``documents`` (doc_id, text) into shards below ``folder``; returns the saved index.

    The index has one row per document: its slot, shard, file, first token and number of tokens.
    An end mark, the first id after the vocabulary, follows each document and fills the last row
    of a shard. Null texts have no tokens; rows without a doc_id come first, in shard 0; rows
    that share an id follow each other. A task that runs again writes files of its own, and the
    index names only those of tasks that succeeded.
    """
    small_batches(documents.sparkSession)
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    span = own.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("rows")).first()
    least, size = span["least"] or 0, (span["most"] or 0) - (span["least"] or 0) + 1
    shards = max(1, -(-span["rows"] // SHARD_DOCUMENTS))
    placed = own.withColumn("slot", training_slots(F.col("doc_id"), least, size, key))
    shard = F.coalesce(F.floor(F.col("slot") / F.lit(float(size)) * shards), F.lit(0)).cast("long")
    ordered = placed.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "slot", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks_of(ranks)
        encoding = tiktoken.Encoding("shards", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        end = max(known.values()) + 1
        kind = "<u2" if end < 1 << 16 else "<u4"
        current = out = None
        count = 0

        def close() -> None:
            if out is not None:
                out.write(np.full(-count % ROW_TOKENS, end, dtype=kind).tobytes())
                out.close()

        for batch in batches:
            rows = []
            for doc_id, text, slot, shard in zip(*(batch.column(k) for k in range(4))):
                if shard.as_py() != current:
                    close()
                    current, count = shard.as_py(), 0
                    store, base = _store(folder)
                    store.create_dir(base, recursive=True)
                    name = f"shard-{current:06d}-{uuid.uuid4().hex}.{kind[1:]}"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                ids = encoding.encode_ordinary(text.as_py())
                out.write(np.array([*ids, end], dtype=kind).tobytes())
                rows.append((doc_id.as_py(), slot.as_py(), current, f"{folder}/{name}", count, len(ids)))
                count += len(ids) + 1
            names = [x.split()[0] for x in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if n == "path" else pa.int64()) for n, x in zip(names, zip(*rows) if rows else [[]] * 6)], names=names)
        close()

    return saved(ordered.mapInArrow(write, INDEX), "shard_index")


def read_shards(index: DataFrame, first_slot: int = 0) -> DataFrame:
    """The documents of ``index`` from a slot on, with ``ids`` read back from the shards as stored."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            found = []
            for where, first, count in zip(*(batch.column(k).to_pylist() for k in (3, 4, 5))):
                if where != path:
                    path, (store, base) = where, _store(where)
                    file = store.open_input_file(base)
                width = int(where[-1])
                file.seek(first * width)
                found.append(file.read(count * width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "ids"])

    wanted = index.filter((F.col("slot") >= first_slot) | F.col("slot").isNull()) if first_slot else index
    return wanted.mapInArrow(read, INDEX + ", ids binary")


def document_shards(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and read them back: where each one lies, and the digest of its ids."""
    index = write_shards(table(spark, source_dir, "documents"), run_dir(spark, "token_shards"), read_ranks(tokenizer_dir))
    return read_shards(index).select("doc_id", "slot", "shard", "first_token", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"))
