"""64-bit hashes of the words and word shingles of whole Arrow batches, without a Python loop over words.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes hashed at a time: the working arrays take about 30 bytes for each.
_SPAN = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte is white space, and a fixed random number for each byte (equal for A and a)."""
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    numbers = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
    numbers[65:91] = numbers[97:123]
    return space, numbers


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) end to end, and the n + 1 offsets of the texts in them."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes that are ``inside`` begins and ends; none goes on from one text (``bounds``) to the next."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    border = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    begins[border] = inside[border]
    ends[border - 1] = inside[border - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end (ascending, not overlapping), by a random number for each byte value."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SPAN)))
        lo, hi = int(starts[first]), int(ends[last - 1])
        size = max(_SPAN, hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(numbers[data[lo:hi]] * _powers(_STEP, size)[: hi - lo], out=sums[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = (sums[e] - sums[s]) * _powers(_UNSTEP, size)[s]
        first = last
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and n + 1 offsets: text i has the words from offset i to offset i + 1."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    is_space, numbers = _byte_tables()
    space = is_space[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = True
    after[bounds[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return run_hashes(data, starts, ends, numbers), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words (a shorter text: its whole sequence), and their n + 1 offsets."""
    n_words = np.diff(bounds)
    n = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    total = int(out_bounds[-1])
    at = np.arange(total) - np.repeat(out_bounds[:-1] - bounds[:-1], n)
    short = np.repeat(n_words < size, n)
    end = np.repeat(bounds[1:], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(total, np.uint64)
    for j, factor in enumerate(_powers(0xC2B2AE3D27D4EB4F, size + 1)[1:]):
        part = padded[at + j] * factor
        if short.any():
            part[short & (at + j >= end)] = np.uint64(j + 1)
        out += part
    return mix(out), out_bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, ascending."""
    shingles, bounds = shingle_hashes(*word_hashes(texts), size)
    return (np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))


def similar(texts: pa.Array, others: pa.Array, size: int, percent: int) -> pa.Array:
    """Whether the Jaccard similarity of each text's shingles and the other's is at least ``percent`` of 100."""
    alike = []
    for x, y in zip(shingle_sets(texts, size), shingle_sets(others, size), strict=True):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        alike.append(100 * shared >= percent * (len(x) + len(y) - shared))
    return pa.array(alike, pa.bool_())


def text_spans(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most_bytes`` of text at most (one text at least), so that memory stays bounded."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
