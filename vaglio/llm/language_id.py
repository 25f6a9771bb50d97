"""Language identification with string kernels.

The blended-spectrum presence kernel of two texts counts the byte n-grams, of one to three
bytes, that occur in both. Some training texts serve as landmarks (the Nyström method): a text
is described by its kernel values with them. Kernel ridge regression fits one column of weights
per language, one versus the rest. A batch of texts is scored with two matrix products.

A text looks like its likeliest language if enough of its three-byte n-grams are familiar from
the training texts. How many is set on texts held out of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import table, with_results
from vaglio.llm.word_hashes import utf8_buffers

#: Training texts of each language, at most, and landmarks of all languages together.
TEXTS_PER_LANGUAGE, LANDMARKS = 400, 192
#: n-grams found in fewer training texts are left out; of the others the most frequent are kept.
LEAST_TEXTS, VOCABULARY = 3, 6000
RIDGE = 1e-2
#: One training text in so many is held out to set how familiar a text must be.
HELD_OUT = 4
#: Share of the held-out texts that may be odd ones, and standard errors by which a short text may fall below the limit.
ODD, SLACK = 0.05, 2
#: What a text without letters gets.
UNKNOWN = "und"
_CHUNK = 1 << 20
_ROWS = 256

# Bytes become 64 symbols: letters without case, everything else in ASCII a gap, and the bytes
# of other characters folded so that the two cases of an accented letter agree.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 32
_SYMBOL[192:] = 59 + np.arange(64) % 5
_TRIPLES = 64 + 64**2
_CODES = _TRIPLES + 64**3


def mark_ngrams(data: np.ndarray, columns: np.ndarray, row: np.ndarray) -> None:
    """Set ``row[columns[n-gram]]`` for every n-gram of one to three bytes in a text."""
    for at in range(0, len(data), _CHUNK):
        one = _SYMBOL[data[at : at + _CHUNK + 2]]
        two = one[:-1] * 64 + one[1:]
        row[columns[one]] = 1
        row[columns[two + 64]] = 1
        row[columns[two[:-1] * 64 + one[2:] + _TRIPLES]] = 1


def count_ngrams(data: np.ndarray) -> np.ndarray:
    """How often a text has each n-gram of one to three bytes."""
    out = np.zeros(_CODES, dtype=np.int64)
    for at in range(0, len(data), _CHUNK):
        one = _SYMBOL[data[at : at + _CHUNK + 2]]
        own = one[:_CHUNK]
        two = one[:-1] * 64 + one[1:]
        out += np.bincount(np.concatenate([own, two[:_CHUNK] + 64, two[:-1] * 64 + one[2:] + _TRIPLES]), minlength=_CODES)
    return out


def count_familiar(data: np.ndarray, familiar: np.ndarray) -> tuple[int, int]:
    """How many of the three-byte n-grams of a text are familiar ones, and how many it has."""
    found = 0
    for at in range(0, len(data), _CHUNK):
        one = _SYMBOL[data[at : at + _CHUNK + 2]]
        found += int(np.count_nonzero(familiar[(one[:-2] * 64 + one[1:-1]) * 64 + one[2:]]))
    return found, max(0, len(data) - 2)


@dataclass
class LanguageModel:
    """The kept n-grams, the landmarks as presence rows over them, and weights per landmark and language.

    ``familiar`` marks the three-byte n-grams of each language, and ``limits`` has the share of
    them that a text in it must have.
    """

    languages: list[str]
    ngrams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    limits: np.ndarray

    def columns(self) -> np.ndarray:
        out = np.full(_CODES, len(self.ngrams), dtype=np.int16)
        out[self.ngrams] = np.arange(len(self.ngrams))
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the likeliest language and its score for each text, and whether the text looks like it."""
        best, score, familiar = [], [], []
        for first in range(0, len(offsets) - 1, _ROWS):
            ends = offsets[first : first + _ROWS + 1]
            present = np.zeros((len(ends) - 1, len(self.ngrams) + 1), dtype=np.float32)
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                mark_ngrams(data[a:b], columns, present[row])
            votes = kernel(present[:, :-1], self.landmarks) @ self.weights
            odds = np.exp((votes - votes.max(axis=1, keepdims=True)) * 8)
            likeliest = votes.argmax(axis=1)
            familiar.append(np.array([self.fits(data[a:b], k) for a, b, k in zip(ends, ends[1:], likeliest)], dtype=bool))
            best.append(likeliest)
            score.append(odds.max(axis=1) / odds.sum(axis=1))
        return np.concatenate([*best, np.zeros(0, int)]), np.concatenate([*score, np.zeros(0)]), np.concatenate([*familiar, np.zeros(0, bool)])

    def fits(self, data: np.ndarray, language: int) -> bool:
        """Whether a text has as many n-grams of a language as texts in it do, but for chance in short ones."""
        found, count = count_familiar(data, self.familiar[language])
        limit = self.limits[language]
        return found >= limit * count - SLACK * np.sqrt(count * limit * (1 - limit))


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of every pair of presence rows, scaled so that a row has 1 with itself."""
    sizes = [np.sqrt(np.maximum(x.sum(axis=1), 1)) for x in (a, b)]
    return a @ b.T / sizes[0][:, None] / sizes[1]


def familiar_ngrams(ngrams: list[np.ndarray], counts: list[np.ndarray], labels: list[str], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-byte n-grams of each language, and the share of them that a text in it must have.

    The share lies halfway between what held-out texts in the language have, but for a few odd
    ones, and what those in the other languages have. A language with too few texts to hold one
    out has no limit.
    """
    familiar, limits = np.zeros((len(languages), 64**3), dtype=bool), np.zeros(len(languages))
    triples = [(codes[codes >= _TRIPLES] - _TRIPLES, n[codes >= _TRIPLES]) for codes, n in zip(ngrams, counts)]
    own = [[t for t, label in zip(triples, labels) if label == name and len(t[0])] for name in languages]
    held_out = [texts[HELD_OUT - 1 :: HELD_OUT] for texts in own]
    for k, texts in enumerate(own):
        learned = [codes for at, (codes, _) in enumerate(texts) if at % HELD_OUT != HELD_OUT - 1]
        found = np.bincount(np.concatenate([*learned, np.zeros(0, np.int64)]).astype(np.int64), minlength=64**3)
        familiar[k] = found >= min(LEAST_TEXTS, max(1, len(learned) // 10))
        shares = [[n[familiar[k][codes]].sum() / n.sum() for codes, n in group] for group in held_out]
        others = [x for j, group in enumerate(shares) if j != k for x in group]
        if shares[k]:
            limits[k] = min(np.quantile(shares[k], ODD), (np.quantile(shares[k], ODD) + np.median(others or [0])) / 2)
    return familiar, limits


def fit(ngrams: list[np.ndarray], counts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """Fit on the n-grams present in each training text and their counts; rows come in a fixed order."""
    languages = sorted(set(labels))
    found = np.bincount(np.concatenate([*ngrams, np.zeros(0, np.int64)]).astype(np.int64), minlength=_CODES)
    keep = np.argsort(-found, kind="stable")[:VOCABULARY]
    keep = np.sort(keep[found[keep] >= min(LEAST_TEXTS, max(1, len(ngrams) // 10))])
    columns = np.full(_CODES, len(keep))
    columns[keep] = np.arange(len(keep))
    present = np.zeros((len(ngrams), len(keep) + 1), dtype=np.float32)
    for row, codes in enumerate(ngrams):
        present[row, columns[codes]] = 1
    present = present[:, :-1]
    landmarks = present[np.unique(np.linspace(0, max(0, len(ngrams) - 1), LANDMARKS).astype(int))] if len(ngrams) else present
    inner = kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh(inner) if len(inner) else (np.zeros(0), inner)
    good = values > 1e-6
    whiten = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel(present, landmarks) @ whiten
    target = np.array([[float(x == y) for y in languages] for x in labels]).reshape(len(labels), len(languages))
    balance = 1 / np.maximum(target.sum(axis=0), 1)
    weight = (target @ balance)[:, None]
    ridge = np.linalg.solve(mapped.T @ (mapped * weight) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (target * weight))
    return LanguageModel(languages, keep, landmarks, (whiten @ ridge).astype(np.float32), *familiar_ngrams(ngrams, counts, labels, languages))


def train(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each non-null lang, chosen by the hash of their id.

    Only the n-grams of the chosen texts and their counts reach the driver, each of bounded size.
    """
    known = documents.filter("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).select("doc_id", F.col("lang").alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column(1))
            sets, counts = [], []
            for a, b in zip(offsets, offsets[1:]):
                row = count_ngrams(data[a:b])
                sets.append(np.flatnonzero(row).astype(np.int32))
                counts.append(row[sets[-1]].astype(np.int32))
            found = [pa.array([x.tobytes() for x in column], pa.binary()) for column in (sets, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *found], names=["doc_id", "label", "ngrams", "counts"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "label")
    found = sorted(texts.mapInArrow(describe, "doc_id long, label string, ngrams binary, counts binary").collect(), key=lambda r: (r.label, r.doc_id))
    ngrams, counts = ([np.frombuffer(r[name], dtype=np.int32) for r in found] for name in ("ngrams", "counts"))
    return fit(ngrams, counts, [r.label for r in found])


def predict_language(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``documents``, with ``lang_pred``, ``score`` and ``fits``.

    The whole text is read and nothing else. ``lang_pred`` is the likeliest of the learned
    languages, and ``fits`` tells whether the text looks like it at all. Null texts and texts
    without a letter get ``und`` and score 0; so does every text if the model knows no language.
    """
    def compute(texts: pa.Array, letters: pa.Array) -> list[pa.Array]:
        known = letters.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
        best, score, fits = np.full(len(known), -1), np.zeros(len(known)), known
        if known.any():
            best, score, fits = model.predict(*utf8_buffers(texts), model.columns())
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        return [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(fits & known)]

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return with_results(documents, [letters], keep, compute, "lang_pred string, score double, fits boolean")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one document in three, by its id, is held out of the training."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_language(documents, train(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
