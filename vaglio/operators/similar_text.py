"""Pairs of texts that are nearly the same, without comparing every text with every other.

If two texts differ by at most ``d`` edits and the shorter is cut into ``d + 1`` pieces, one piece
is left untouched and stands in the longer text, shifted by no more than the edits before and
after it allow. So only texts that share a piece in such a place are compared. No similar pair is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaglio.session import cut_lineage


def most_edits(length: int, part: int) -> int:
    """Edits allowed for a longer text of this length: one for every ``part`` characters."""
    return length // part


def pieces(text: str, part: int) -> Iterator[str]:
    """Keys of a text as the shorter one: its pieces, for each length that the longer one can have."""
    longer = len(text)
    while len(text) >= longer - (edits := most_edits(longer, part)):
        at = 0
        for k in range(edits + 1):
            size = (len(text) + k) // (edits + 1)
            yield f"{longer} {len(text)} {k} {text[at : at + size]}"
            at += size
        longer += 1


def places(text: str, part: int) -> Iterator[str]:
    """Keys of a text as the longer one: what stands where a piece of a shorter one can have moved to."""
    edits = most_edits(len(text), part)
    for shorter in range(len(text) - edits, len(text) + 1):
        at, more = 0, len(text) - shorter
        for k in range(edits + 1):
            size = (shorter + k) // (edits + 1)
            first = max(0, at - k, at + more - (edits - k))
            last = min(len(text) - size, at + k, at + more + (edits - k))
            for start in range(first, last + 1):
                yield f"{len(text)} {shorter} {k} {text[start : start + size]}"
            at += size


def similar_pairs(texts: DataFrame, name: str, part: int = 5) -> DataFrame:
    """``a, b, distance`` for every two different texts with at most one edit for each ``part`` characters of the longer.

    ``texts`` holds each text once in column ``name``, never NULL. An edit inserts, deletes or
    replaces a character; case doesn't count, accents do. Each pair comes once, in no fixed order.
    """
    own = cut_lineage(texts.select(F.col(name).alias("text"), F.lower(name).alias("plain")))

    def keys(make) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(key, text, plain) for text, plain in zip(*(c.to_pylist() for c in batch.columns)) for key in set(make(plain, part))]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.string()) for c in zip(*found)] if found else [pa.array([], pa.string())] * 3, names=["key", "text", "plain"])

        return own.mapInArrow(run, "key string, text string, plain string")

    # both sides are saved, so adaptive execution can split a key that very many texts share
    shorter, longer = cut_lineage(keys(pieces)).alias("s"), cut_lineage(keys(places)).alias("l")
    distance = F.levenshtein("s.plain", "l.plain")
    sizes = F.length("s.plain"), F.length("l.plain")
    once = (sizes[0] < sizes[1]) | (F.col("s.text") < F.col("l.text"))
    near = shorter.join(longer, (F.col("s.key") == F.col("l.key")) & once & (distance * part <= sizes[1]))
    return near.select(F.col("s.text").alias("a"), F.col("l.text").alias("b"), distance.alias("distance")).distinct()
