"""Find phrases whose words occur together more often than their parts would suggest.

Counting all n-grams of a large collection moves every word several times. Here the texts are
parsed into chunks first: a chunk ends at a word whose hash says so, so equal passages give equal
chunks wherever they stand. Neighbouring chunks overlap by one word less than the longest phrase,
and a phrase belongs to the chunk in which it starts. The distinct chunks and how often each was
parsed are all that is needed: n-grams are counted inside each distinct chunk once, weighted by
its frequency.

Texts are split at ``. , ; : ! ?`` and line ends into pieces, and those at spaces and tabs into
words. A-Z count as a-z. Phrases stay within a piece. Null texts are empty, and a missing language
is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import saved, small_batches, table
from vaglio.llm.word_hashes import shingles, text_words, words_of_texts

#: Words of the longest phrase, and the least number of times that a phrase must occur.
LONGEST, LEAST = 3, 10
#: One word in so many ends a chunk; a chunk without such a word ends after so many.
TRIGGER, LONG_CHUNK = 16, 64
#: A phrase goes if a longer one has at least this share of its occurrences, in percent.
ABSORBED = 50
#: Phrases reported for each language.
TOP = 2000
#: Bytes of text parsed at once, about.
RUN = 1 << 20
#: Bits of the map of frequent phrases, and chunks whose phrases are counted together.
BITS, TOGETHER = 1 << 26, 1 << 17

_PLAIN = bytes(32 if b == 9 else 10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _runs(data: bytes) -> Iterator[bytes]:
    """The text in runs of about :data:`RUN` bytes that end between pieces."""
    at = 0
    while at < len(data):
        end = data.find(b"\n", at + RUN)
        end = len(data) if end < 0 else end + 1
        yield data[at:end]
        at = end


def _words(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of its piece."""
    gap = np.ones(len(run) + 2, dtype=bool)
    gap[1:-1] = (run == 32) | (run == 10)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(np.flatnonzero(run == 10), starts)


def _ends_of_groups(groups: np.ndarray) -> np.ndarray:
    """For each position, the position after the last one of its group."""
    last = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups))
    return np.repeat(last, np.diff(last, prepend=0))


def parse(text: bytes, longest: int = LONGEST) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text and the number of words in each that phrases of it start with."""
    for run in _runs(_single_spaced(text.translate(_PLAIN))):
        data = np.frombuffer(run, dtype=np.uint8)
        starts, ends, pieces = _words(data)
        if not len(starts):
            continue
        final = text_words(data) % np.uint64(TRIGGER) == 0
        first = np.append(True, final[:-1] | (pieces[1:] != pieces[:-1]))
        at = np.arange(len(starts))
        first |= (at - np.maximum.accumulate(np.where(first, at, 0))) % LONG_CHUNK == 0
        heads = np.flatnonzero(first)
        following = np.append(heads[1:], len(starts))
        tails = np.minimum(following + longest - 1, _ends_of_groups(pieces)[heads])
        for a, b, own in zip(starts[heads].tolist(), ends[tails - 1].tolist(), (following - heads).tolist()):
            yield run[a:b], own


def _single_spaced(data: bytes) -> bytes:
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def chunk_frequencies(documents: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, chunk, own, n``: the distinct chunks of each language and how often they were parsed."""
    small_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                texts = batch.column(1).filter(pa.array(langs == lang)).cast(pa.binary()).to_pylist()
                found = list(parse(b"\n".join(texts), longest))
                if found:
                    chunks, own = zip(*found)
                    rows = pa.table({"chunk": pa.array(chunks, pa.binary()), "own": pa.array(own, pa.int32())})
                    counted = rows.group_by(["chunk", "own"]).aggregate([([], "count_all")]).combine_chunks()
                    columns = [counted["chunk"].cast(pa.string()), counted["own"], counted["count_all"].cast(pa.int64())]
                    yield from _with_language(lang, columns, ["chunk", "own", "n"])

    own = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = own.mapInArrow(run, "lang string, chunk string, own int, n long")
    return parsed.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))


def _with_language(lang: str, columns: list[pa.ChunkedArray], names: list[str]) -> Iterator[pa.RecordBatch]:
    found = pa.table(dict(zip(["lang", *names], [pa.array([lang] * len(columns[0]), pa.string()), *columns])))
    return iter(found.to_batches())


def frequent_bits(counts: DataFrame) -> np.ndarray:
    """The hashes of the phrases in ``counts`` (``lang, phrase``) as a bitmap of :data:`BITS` bits.

    The bitmap keeps its size however many phrases there are; where two share a bit, a rare phrase
    may pass for a frequent one, which costs time but no result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            bits = [_bits(lang, shingles(words, len(words)))[0] for lang, words in zip(langs, words_of_texts(batch.column(1)))]
            bits = np.array(bits, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 5), pa.array(1 << (bits & 31))], names=["place", "bit"])

    found = counts.select("lang", "phrase").mapInArrow(run, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(BITS >> 5, dtype=np.uint32)
    out[found["place"].to_numpy()] = found["bits"].to_numpy()
    return out


def _bits(lang: str, hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ np.uint64(crc32(lang.encode()))) % np.uint64(BITS)).astype(np.int64)


def phrase_counts(chunks: DataFrame, sizes: range, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, size, n``: occurrences of the phrases of ``sizes`` words, counted in the distinct chunks.

    With ``frequent``, phrases that start or end with a phrase of one word less outside that bitmap are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                yield from count(pa.Table.from_batches(held))
                held = []
        if held:
            yield from count(pa.Table.from_batches(held))

    def count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for lang in rows["lang"].unique().to_pylist():
            part = rows.filter(pc.equal(rows["lang"], lang))
            data = "\n".join(part["chunk"].to_pylist()).encode()
            starts, ends, chunk = _words(np.frombuffer(data, dtype=np.uint8))
            own, n = part["own"].to_numpy(), part["n"].to_numpy()
            place = np.arange(len(starts)) - np.searchsorted(chunk, np.arange(len(own)))[chunk]
            left = _ends_of_groups(chunk) - np.arange(len(starts))
            phrases, lengths, counts = [], [], []
            for size in sizes:
                at = np.flatnonzero((place < own[chunk]) & (left >= size))
                if frequent is not None and len(at):
                    parts = _bits(lang, shingles(text_words(np.frombuffer(data, dtype=np.uint8)), size - 1))
                    known = frequent[parts >> 5] >> (parts & 31).astype(np.uint32) & 1 == 1
                    at = at[known[at] & known[at + 1]]
                phrases += [data[a:b] for a, b in zip(starts[at].tolist(), ends[at + size - 1].tolist())]
                lengths.append(np.full(len(at), size, np.int32))
                counts.append(n[chunk[at]])
            found = pa.table({"phrase": pa.array(phrases, pa.binary()), "size": np.concatenate(lengths), "n": np.concatenate(counts)})
            summed = found.group_by(["phrase", "size"]).aggregate([("n", "sum")]).combine_chunks()
            yield from _with_language(lang, [summed["phrase"].cast(pa.string()), summed["size"], summed["n_sum"]], ["phrase", "size", "n"])

    counted = chunks.select("lang", "chunk", "own", "n").mapInArrow(run, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(chunks: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of every phrase of up to ``longest`` words that occurs at least ``least`` times.

    A phrase is never more frequent than its parts, so phrases of three and more words are only
    counted where both of their halves of one word less may be frequent.
    """
    levels = [saved(phrase_counts(chunks, range(1, 3)).filter(F.col("n") >= least), "phrase_counts")]
    for size in range(3, longest + 1):
        frequent = frequent_bits(levels[-1].filter(F.col("size") == size - 1))
        levels.append(saved(phrase_counts(chunks, range(size, size + 1), frequent).filter(F.col("n") >= least), "phrase_counts"))
    return reduce(DataFrame.union, levels)


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to ``longest`` words in each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and ``n`` all words of the
    language. ``score`` is ``a * a / (l * r)`` in millionths, rounded down; the cut with the lowest
    score counts, the first of equal ones. A phrase inside a longer one that has at least half of its
    occurrences goes. All counts are exact, over whole texts; a phrase is at most as frequent as its
    parts, so those that are too rare can go before anything is joined.
    """
    chunks = saved(chunk_frequencies(documents, longest), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total"))
    counts = frequent_phrases(chunks, longest, least)
    split = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    inner = "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    inside = split.filter("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("n").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = split.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < ABSORBED * F.col("n"), F.lit(True)))

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "words", "size")
    cuts = cuts.select("lang", "phrase", "a", "k", *(F.expr(f"array_join(slice(words, {span}), ' ')").alias(c) for c, span in (("left", "1, k"), ("right", "k + 1, size"))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = "cast((cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as bigint)"
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 2,000 phrases of each language in the documents."""
    return collocations(table(spark, source_dir, "documents"))
