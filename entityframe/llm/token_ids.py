"""Byte-pair token ids of whole Arrow batches.

Texts are cut where the tokenizer's own splitter always cuts (before a
space and a visible character, around line ends, before punctuation), so
each distinct piece needs to be encoded only once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from entityframe.llm.words import run_hashes, text_bytes


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _among(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


_LINE_END = _among((0x09, 0x0D))
_LETTER = _among((0x41, 0x5A), (0x61, 0x7A))
_MARK = _among((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_ASCII_VISIBLE = _among((0x21, 0x7E))
# First bytes of characters that are never white space; C2, E1, E2 and E3 start some that are.
_VISIBLE = _among((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


def _byte_letters() -> dict[int, int]:
    """The visible character by which byte-level vocabularies write each byte: itself, or the next one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    visible = _VISIBLE[data]
    visible[first] = False  # what follows the end of a text does not count
    now, before = data[1:], data[:-1]
    start = np.zeros(len(data), bool)
    start[:-1] = (before == 0x20) & visible[1:]
    # Of several white-space characters before a visible one, the last stands alone.
    after_end = visible[1:] & _LINE_END[before]
    start[:-1] |= after_end
    start[1:] |= after_end | (_LINE_END[now] & _ASCII_VISIBLE[before]) | (_MARK[now] & _LETTER[before])
    start[first] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes texts exactly as the tokenizer does.

    For byte-level tokenizers with the usual splitter. The first
    ``most_pieces`` distinct pieces are remembered; later new ones are
    encoded again in each batch, so memory stays bounded.
    """

    def __init__(self, path: str, most_pieces: int = 200_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._numbers = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self._most = most_pieces
        self._known: dict[int, bytes] = {}

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if text.lstrip(" ").isalpha() and not text.startswith("  "):
            ids = [t.id for t in self._model.tokenize(piece.decode("latin-1").translate(self._letters))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none) end to end, and the n + 1 offsets of the texts in them."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        raw = data.tobytes()
        if any(a.encode() in raw for a in self._added):
            return self._encode_whole(texts)
        starts = _piece_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        which, distinct = pd.factorize(run_hashes(data, starts, ends, self._numbers))
        first = np.empty(len(distinct), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        known, found = self._known, []
        for key, start, end in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = self._encode_piece(raw[start:end])
                if len(known) < self._most:
                    known[key] = ids
            found.append(ids)
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = (np.cumsum(sizes) - sizes)[which]
        sizes = sizes[which]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.arange(done[-1]) + np.repeat(at - done[:-1], sizes)]
        return ids, done[np.searchsorted(starts, bounds)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For texts that spell out one of the added tokens."""
        found = [x.ids for x in self._tokenizer.encode_batch(texts.fill_null("").to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.concatenate([[0], np.cumsum([*map(len, found)])]).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, so that all tasks that run there share what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
