"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few statistics. Shallow trees are boosted on one statistic at a time,
in turn, and add up to one lookup table per statistic; trees on pairs of statistics then fit
what is left. A score is the sum of one table entry per statistic and pair, so scoring is a few
vectorised additions, and the tables can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.common import sampled, table, with_results
from vaglio.llm.word_hashes import shingles, utf8_buffers, words_of_texts

#: Labelled texts that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: A score from which a text counts as good.
THRESHOLD = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 10
CYCLES, PAIR_CYCLES, RATE = 150, 60, 0.1

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "exclamation_share", "bar_share",
    "stop_share", "comma_share", "line_share", "other_share", "distinct_words", "top_word", "repeated_runs",
)


def _mask(characters: str) -> np.ndarray:
    out = np.zeros(256)
    out[list(characters.encode())] = 1
    return out


_CLASSES = np.stack([
    _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _mask("0123456789"), _mask("#*$%&<>@^~=+{}[]\\_"), _mask("!"), _mask("|"),
    _mask(".?"), _mask(",;:"), _mask("\n"), _mask("\"'()/-`"),
], axis=1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, each over the whole text; zeros for null and empty texts."""
    out = np.zeros((len(texts), len(FEATURES)))
    if not len(texts):
        return out
    data, offsets = utf8_buffers(texts)
    for row, words in enumerate(words_of_texts(texts)):
        count = len(words)
        if not count:
            continue
        counts = np.zeros(256)
        for at in range(offsets[row], offsets[row + 1], 1 << 20):
            counts += np.bincount(data[at : min(at + (1 << 20), offsets[row + 1])], minlength=256)
        size = max(1.0, counts.sum() - counts[[32, 9, 10, 11, 12, 13]].sum())
        _, repeats = np.unique(words, return_counts=True)
        runs = shingles(words, 3)
        out[row, 0] = np.log1p(count)
        out[row, 1] = size / count
        out[row, 2:11] = counts @ _CLASSES / size
        out[row, 11] = len(repeats) / count
        out[row, 12] = repeats.max() / count
        out[row, 13] = 1 - len(np.unique(runs)) / len(runs)
    return out


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its lookup table, and a table for each pair of features."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for k, values in enumerate(self.tables):
            total += values[np.searchsorted(self.edges[k], features[:, k], side="right")]
        coarse = [np.searchsorted(edges, features[:, k], side="right") for k, edges in enumerate(self.pair_edges)]
        for a, b, values in self.pairs:
            total += values[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.zeros(0)


def _stump(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best tree with up to three leaves on one binned feature, as a value for each bin."""
    out = np.zeros(len(gradient))
    spans = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, 0, 0, 0)
        for low, high in spans:
            g, h = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            if high - low > 1:
                gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), low, low + k + 1, high))
        if not best[3]:
            break
        _, low, cut, high = best
        spans.remove((low, high))
        spans += [(low, cut), (cut, high)]
    for low, high in spans:
        out[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
    return out


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once, as a table of values, with its gain."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    gain = 0.0
    corners = []
    for x in (g, h):
        inner = x[1:-1, 1:-1]
        corners.append((inner, x[1:-1, -1:] - inner, x[-1:, 1:-1] - inner, x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + inner))
    gain = sum(a**2 / (b + 1) for a, b in zip(*corners))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.empty_like(gradient)
    for rows, columns, k in ((slice(i + 1), slice(j + 1), 0), (slice(i + 1), slice(j + 1, None), 1), (slice(i + 1, None), slice(j + 1), 2), (slice(i + 1, None), slice(j + 1, None), 3)):
        out[rows, columns] = corners[0][k][i, j] / (corners[1][k][i, j] + 1)
    return float(gain[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on labelled rows. Without rows every score is 0.5; with one label, close to it."""
    count, width = features.shape
    edges = [_edges(features[:, k], BINS) for k in range(width)]
    pair_edges = [_edges(features[:, k], PAIR_BINS) for k in range(width)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    bins = [np.searchsorted(edges[k], features[:, k], side="right") for k in range(width)]
    coarse = [np.searchsorted(pair_edges[k], features[:, k], side="right") for k in range(width)]
    total = np.full(count, base)
    for _ in range(CYCLES if count else 0):
        for k in range(width):
            p = 1 / (1 + np.exp(-total))
            size = len(tables[k])
            step = RATE * _stump(np.bincount(bins[k], labels - p, size), np.bincount(bins[k], p * (1 - p), size))
            tables[k] += step
            total += step[bins[k]]

    def sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (labels - p, p * (1 - p)))

    found = sorted(((_cross(*sums(a, b))[0], a, b) for a in range(width) for b in range(a)), reverse=True)[:PAIRS] if count else []
    pairs = [(a, b, np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1))) for _, a, b in found]
    for _ in range(PAIR_CYCLES):
        for a, b, values in pairs:
            step = RATE * _cross(*sums(a, b))[1]
            values += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(edges, base, tables, pair_edges, pairs)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and quality (0 or 1; rows with null are left out). Only the statistics
    of the chosen texts reach the driver.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    known = F.broadcast(sampled(known, "doc_id", rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))], names=["label", "features"]
            )

    chosen = documents.select("doc_id", "text").join(known, "doc_id").select(F.col("label").cast("int").alias("label"), "text")
    found = chosen.mapInArrow(describe, "label int, features array<double>").collect()
    return fit(np.array([r.features for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found], dtype=float))


def score_quality(documents: DataFrame, model: AdditiveModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``documents``, with ``score`` and ``predicted``.

    The score reads the whole text and nothing else; null counts as empty. Repeated rows give
    repeated results.
    """
    scored = with_results(documents, [], keep, lambda texts: [pa.array(model.score(text_statistics(texts)))], "score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one document in five, by its id, is held out of the training."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, table(spark, source_dir, "labels").filter(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
