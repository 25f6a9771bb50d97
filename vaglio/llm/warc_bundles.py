"""Web archives as seekable Zstandard bundles.

Each task writes one bundle: WARC records in independent Zstandard frames, closed by a seek
table in a skippable frame, so that any reader of the seekable format, or of plain Zstandard,
opens it. An index maps every record to its bundle, its frame and its offset within the
unpacked frame; reading one record unpacks one frame.

A payload that several pages share is stored once. The page with the smallest id holds it as a
``response``; the others are ``revisit`` records that name that page.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.common import saved, small_batches, table
from vaglio.session import run_dir

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 100
#: Unpacked size at which a frame ends.
FRAME_BYTES = 1 << 20
LEVEL = 3

INDEX = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path in it of a folder or file in shared storage."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, is_revisit: bool) -> bytes:
    """One WARC/1.1 record; a revisit names the page that holds its payload and stores none."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if is_revisit:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if is_revisit else payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record in an unpacked frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: packed and unpacked size of each frame, then their number."""
    body = b"".join(struct.pack("<II", *frame) for frame in frames) + struct.pack("<IBI", len(frames), 0, 0x8F92EAB1)
    return struct.pack("<II", 0x184D2A5E, len(body)) + body


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame of a bundle, read from its end."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != 0x8F92EAB1:
        raise ValueError("the bundle has no seek table")
    return [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - k)) for k in range(count)]


def with_first_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, first_id``: first_id names the page that holds the payload, if another does.

    Only digests shared by several pages enter the join, so unique pages need no partner there.
    """
    own = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        own.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1 and first_id is not null")
        .select("digest", "first_id")
    )
    joined = own.join(saved(shared, "shared_payloads"), "digest", "left")
    same = F.col("page_id").eqNullSafe(F.col("first_id"))
    return joined.withColumn("first_id", F.when(~same, F.col("first_id"))).select("page_id", "url", "payload", "digest", "first_id")


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record below ``folder``; returns the saved index.

    A null html counts as empty. A task that runs again writes a bundle of its own; the index
    names only the bundles of tasks that succeeded. Rows that repeat the smallest page_id of a
    shared payload are each stored in full.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        bundle = f"bundle-{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
        frames: list[tuple[int, int]] = []
        out = None
        offset = 0
        buffer = bytearray()
        ids: list[int | None] = []
        starts: list[int] = []

        def flush() -> pa.RecordBatch:
            nonlocal offset
            packed = packer.compress(bytes(buffer))
            out.write(packed)
            ends = [*starts[1:], len(buffer)]
            rows = [ids, [f"{folder}/{bundle}"] * len(ids), [offset] * len(ids), [len(packed)] * len(ids), starts, [e - s for s, e in zip(starts, ends)]]
            done = pa.RecordBatch.from_arrays(
                [pa.array(x, pa.string() if k == 1 else pa.int64()) for k, x in enumerate(rows)], names=[x.split()[0] for x in INDEX.split(", ")]
            )
            frames.append((len(packed), len(buffer)))
            offset += len(packed)
            buffer.clear()
            ids.clear()
            starts.clear()
            return done

        for batch in batches:
            for page_id, url, payload, digest, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{bundle}", compression=None)
                ids.append(page_id)
                starts.append(len(buffer))
                buffer += record(page_id, url, payload, digest, first_id, first_id is not None)
                if len(buffer) >= FRAME_BYTES:
                    yield flush()
        if out is not None:
            if buffer:
                yield flush()
            out.write(seek_table(frames))
            out.close()

    small_batches(pages.sparkSession)
    return saved(with_first_pages(pages).mapInArrow(write, INDEX), "warc_index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record that ``index`` names, read back frame by frame; digests of stored payloads are computed anew."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(x) if (x := name.removeprefix("<urn:page:").rstrip(">")) else None
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for bundle, offset, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = _store(bundle)
                with store.open_input_file(path) as file:
                    file.seek(offset)
                    data = unpack(file.read(size))
                rows = []
                for headers, body in parse_records(data):
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest()
                    rows.append((
                        number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), int(headers["X-Payload-Length"]) if revisit else len(body),
                        digest, headers["WARC-Type"], number(headers["WARC-Refers-To"]) if revisit else None,
                    ))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=[x.split()[0] for x in RECORDS.split(", ")])

    frames = index.select("bundle", "frame_offset", "frame_bytes").distinct()
    return frames.mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every web page and read the archives back: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``."""
    index = write_bundles(table(spark, source_dir, "pages"), run_dir(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
