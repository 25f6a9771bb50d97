"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of characters other than the space and the ASCII controls tab to carriage
return; A-Z count as a-z. Each word gets a hash of its bytes, and a shingle a hash of its
words in order, so that texts are compared without keeping their strings. Two different
words or shingles share a hash with odds of about 2 to the power -60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the working memory, whatever the length of a text.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_INVERSE_STEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of the splitmix generator)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODE = np.arange(256, dtype=np.uint64)
_CODE[65:91] += np.uint64(32)
_CODE = mix((_CODE + np.uint64(1)) * _ODD)
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, CHUNK_BYTES + 1), _powers(_INVERSE_STEP, CHUNK_BYTES + 1)


def _chunk_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in a run of bytes."""
    gap = np.empty(len(data) + 2, dtype=bool)
    gap[0] = gap[-1] = True
    np.take(_GAP, data, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= CHUNK_BYTES else (_powers(_STEP, len(data) + 1), _powers(_INVERSE_STEP, len(data) + 1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * up[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return starts, ends, mix(hashes + (ends - starts).astype(np.uint64) * _ODD)


def text_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text given as UTF-8 bytes, in order."""
    if len(data) <= CHUNK_BYTES:
        return _chunk_words(data)[2]
    parts, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_GAP[data[at:end]])
            while not len(gaps) and end < len(data):  # one word longer than the chunk
                more = min(end + CHUNK_BYTES, len(data))
                gaps = np.flatnonzero(_GAP[data[end:more]]) + (end - at)
                end = more
            end = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        parts.append(_chunk_words(data[at:end])[2])
        at = end
    return np.concatenate(parts)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets (one more than texts) of an Arrow string array; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8), offsets


def words_of_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow string array, in order; null counts as empty.

    Short texts are hashed together, many at once; a text longer than a chunk on its own.
    """
    if not len(texts):
        return
    data, offsets = utf8_buffers(texts)
    first, count = 0, len(texts)
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES // 2, side="right")) - 1)
        last = min(last, count)
        if last == first + 1:
            yield text_words(data[offsets[first] : offsets[last]])
        else:
            # a gap byte between neighbouring texts keeps their words apart
            own = np.diff(offsets[first : last + 1])
            shift = np.arange(last - first)
            run = np.full(int(own.sum()) + last - first, 32, dtype=np.uint8)
            keep = np.ones(len(run), dtype=bool)
            bounds = offsets[first + 1 : last + 1] - offsets[first] + shift
            keep[bounds] = False
            run[keep] = data[offsets[first] : offsets[last]]
            starts, _, hashes = _chunk_words(run)
            yield from np.split(hashes, np.searchsorted(starts, bounds[:-1]))
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; of a shorter text, the whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out += words[k : k + count]
    return mix(out + np.uint64(size))
