"""SentencePiece ids of whole texts, from a table of each prefix's last piece.

The library's pair merging gives every prefix of a text one encoding, so one
last piece. That piece is found among the pieces that end there (one pass of
an automaton over the text): it is the only one that fits beside the last
piece of what is left before it. Two pieces fit if merging them side by side
never joins across their border. From the end of the table the ids are
recovered backwards. Time grows with the text's length, also without any
white space in it.

Texts are cut wherever no piece holds both neighbouring bytes, as merging
never crosses such a place. So each distinct part is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from entityframe.llm.words import run_hashes, text_bytes, text_spans

SPACE = "▁"  # how pieces write a space


class PieceEncoder:
    """Encodes exactly as the library does, for pair-merging models that keep characters as they are.

    The first ``most_parts`` distinct parts of texts are remembered; later new
    ones are encoded again in each batch, so memory stays bounded.
    """

    def __init__(self, path: str, most_parts: int = 500_000):
        self.library = model = SentencePieceProcessor(model_file=path)
        probe = f"  a ﬁ{SPACE} \t"
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or any(map(model.is_unused, range(len(model)))):
            raise ValueError("only models that keep characters as they are and use all their pieces are supported")
        plain = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        self._ids = {model.id_to_piece(i): i for i in range(len(model)) if plain(i)}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._ending = ahocorasick.Automaton()
        self._joined = np.zeros((256, 256), bool)
        for piece in self._ids:
            if self.merges(piece) is not None:
                self._ending.add_word(piece, piece)
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self._joined[data[:-1], data[1:]] = True
        self._ending.make_automaton()
        self.fit = lru_cache(1 << 20)(self._fit)
        self._numbers = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
        self._most, self._known = most_parts, {}

    @lru_cache(1 << 16)
    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How ``piece`` comes about: each merge's score, and the first and last symbol after it. None if it never does."""
        symbols, done = list(piece), []
        while len(symbols) > 1:
            score, left = max((self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == -np.inf:
                return None
            symbols[-left : 2 - left] = [symbols[-left] + symbols[1 - left]]
            done.append((score, symbols[0], symbols[-1]))
        return done

    def _fit(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart: replays both pieces' merges, the best (then leftmost) pair first."""
        before, after = iter(self.merges(left)), iter(self.merges(right))
        last, first = left[-1], right[0]
        one, other = next(before, None), next(after, None)
        while True:
            across = self._scores.get(last + first, -np.inf)
            in_left, in_right = one[0] if one else -np.inf, other[0] if other else -np.inf
            if across > in_left and across >= in_right:
                return False
            if one and in_left >= in_right:
                last, one = one[2], next(before, None)
            elif other:
                first, other = other[1], next(after, None)
            else:
                return True

    def encode_part(self, text: str) -> list[int]:
        """The ids of ``text``, its spaces written as in pieces."""
        last = [""] * (len(text) + 1)  # a character that no piece has stands for itself
        for end, piece in self._ending.iter(text):
            start = end + 1 - len(piece)
            if not last[end + 1] and (not start or self.fit(last[start] or text[start - 1], piece)):
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at] or text[at - 1]
            found = self._ids.get(piece)
            ids += [found] if found is not None else [self._bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none) end to end, and the n + 1 offsets of the texts in them."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        # Every text but an empty one is encoded as if a space stood before it.
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self._joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        which, distinct = pd.factorize(run_hashes(data, starts, ends, self._numbers))
        first = np.empty(len(distinct), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        raw, found = data.tobytes(), []
        for key, start, end in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            ids = self._known.get(key)
            if ids is None:
                ids = np.array(self.encode_part(raw[start:end].decode().replace(" ", SPACE)), "<i4").tobytes()
                if len(self._known) < self._most:
                    self._known[key] = ids
            found.append(ids)
        pool = np.frombuffer(b"".join(found), "<i4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        done = np.concatenate([[0], np.cumsum(sizes)])
        return pool[np.arange(done[-1]) + np.repeat(at - done[:-1], sizes)], done[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, so that all tasks that run there share what it remembers."""
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, and the text that the library decodes from them, for each row of ``docs`` (doc_id, text).

    ``model`` is a SentencePiece file that every worker can open. No begin or
    end ids are added. Null and empty texts have no ids and decode to an empty
    text. Rows that repeat a document are encoded each for itself; ids may be
    null. Memory grows with the longest text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for span in text_spans(batch, "text", 1 << 20):
                ids, bounds = encoder.encode(span.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                texts = encoder.library.decode(lists.to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([span.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")
