"""Finding benchmark passages in documents, also where some of their words were changed.

Passages and documents are compared as sequences of words. A window of an
item's size is embedded by random walks: each step copies the current word
and moves on or stays by a random bit of that word, so that after an edit
both walks soon meet again and few edits leave the embeddings nearly equal
position by position. Each of ``TABLES`` walks samples ``SYMBOLS`` positions,
which form one key. The keys of all items are kept in a sorted table; looking
up a window's keys there gives its candidates, which are verified by exact
edit distance.

Windows are laid only where they can matter: so that three words in a row
stand where some item of that size has them. That loses nothing: with the
edits that ``most_edits`` allows, three unchanged words in a row always
remain. Items that share words and place share the window, however many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.llm.words import mix, shingle_hashes, text_spans, word_hashes

# With an edit in every fourth word a walk's sample still matches with a chance of about 0.15; 32 walks miss 1 in 200.
TABLES, SYMBOLS, SEED_WORDS = 32, 2, 3
_MATCH = "doc_id bigint, item_id bigint, first_word bigint, item_words int, edits int"


def most_edits(n_words: np.ndarray) -> np.ndarray:
    """Edited words allowed in a passage: a quarter, and few enough that three in a row stay unchanged."""
    return np.maximum(np.minimum(n_words // 4, (n_words - SEED_WORDS) // SEED_WORDS), 0)


def embed(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Samples of the walks over each window (``sizes`` words from ``starts``, none from ``ends`` on): windows x TABLES x SYMBOLS."""
    steps = 3 * int(sizes.max(initial=0))
    rng = np.random.default_rng(11)
    share = rng.random((TABLES, SYMBOLS))
    bits = rng.integers(0, 64, (3 * 4096, TABLES), dtype=np.uint64)
    wanted = (share * 3 * sizes[:, None, None]).astype(np.int64)
    out = np.zeros((len(starts), TABLES, SYMBOLS), np.uint64)
    at = np.zeros((len(starts), TABLES), np.int64)
    limit = np.minimum(sizes, ends - starts)[:, None]
    padded = np.append(words, np.uint64(0))
    for step in range(steps):
        inside = at < limit
        now = np.where(inside, padded[np.where(inside, starts[:, None] + at, 0)], np.uint64(1))
        np.copyto(out, now[:, :, None], where=wanted == step)
        at += ((now >> bits[step % len(bits)]) & np.uint64(1)).astype(np.int64)
    return out


def _keys(samples: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """windows x TABLES: one number for all samples of a walk, its table and the window's size."""
    keys = np.arange(1, TABLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + sizes.astype(np.uint64)[:, None]
    for symbol in range(SYMBOLS):
        keys = mix(keys ^ samples[:, :, symbol])
    return keys


def _matching(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``wanted`` and a place in the ascending ``ordered`` with the same value."""
    first = np.searchsorted(ordered, wanted)
    n = np.searchsorted(ordered, wanted, side="right") - first
    return np.repeat(np.arange(len(wanted)), n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def passage_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any run of ``text``, and where that run ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
    return int(row.min()), int(row.argmin())


@dataclass(frozen=True)
class Items:
    """A block of items, ready to look up."""

    ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    key_item: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray
    seed_size: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> Items:
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        seeds, seed_bounds = shingle_hashes(words, bounds, SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(seed_bounds))
        at = np.arange(len(seeds)) - seed_bounds[item]
        sizes = np.diff(bounds)
        long_enough = sizes[item] >= SEED_WORDS
        places = np.unique(np.rec.fromarrays([x[long_enough] for x in (seeds, at, sizes[item])], names="seed,at,size"))
        usable = np.flatnonzero(sizes >= SEED_WORDS)
        keys = _keys(embed(words, bounds[usable], sizes[usable], bounds[usable + 1]), sizes[usable]).ravel()
        order = np.argsort(keys, kind="stable")
        return cls(ids, words, bounds, keys[order], np.repeat(usable, TABLES)[order], places["seed"], places["at"], places["size"])

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first word and size of each window in which three words stand where an item has them, each once."""
        grams, gram_bounds = shingle_hashes(words, bounds, SEED_WORDS)
        common = np.zeros(1 << 20, bool)
        common[self.seeds & np.uint64((1 << 20) - 1)] = True
        hits = np.flatnonzero(common[grams & np.uint64((1 << 20) - 1)])
        hit, which = _matching(self.seeds, grams[hits])
        hits = hits[hit]
        doc = np.searchsorted(gram_bounds, hits, side="right") - 1
        start = np.maximum(hits - gram_bounds[doc] - self.seed_at[which], 0) + bounds[doc]
        found = np.unique(np.stack([doc, start, self.seed_size[which]]), axis=1)
        return found[0], found[1], found[2]

    def matches(self, texts: pa.Array) -> list[tuple[int, int | None, int, int, int]]:
        """For each text and item found in it: text, item id, first word of the window, item's words, edits."""
        words, bounds = word_hashes(texts)
        doc, start, size = self.windows(words, bounds)
        sizes = np.diff(self.bounds)
        allowed = most_edits(sizes)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for lo in range(0, len(doc), 2048):
            d, s, n = doc[lo : lo + 2048], start[lo : lo + 2048], size[lo : lo + 2048]
            window, place = _matching(self.keys, _keys(embed(words, s, n, bounds[d + 1]), n).ravel())
            near = np.unique(np.stack([window // TABLES, self.key_item[place]]), axis=1)
            for at, i1 in near.T.tolist():
                d1, s1 = int(d[at]), int(s[at])
                own, slack = self.words[self.bounds[i1] : self.bounds[i1 + 1]], int(allowed[i1])
                text = words[max(bounds[d1], s1 - slack) : min(bounds[d1 + 1], s1 + len(own) + slack)]
                if np.isin(own, text, invert=True).sum() > slack:  # each of these words takes an edit
                    continue
                edits, _ = passage_edits(own, text)
                if edits <= slack and (edits, s1) < best.get((d1, i1), (slack + 1, 0)):
                    best[d1, i1] = edits, s1
        return [(d, self.ids[i], int(s - bounds[d]), int(sizes[i]), e) for (d, i), (e, s) in best.items()]


def item_blocks(benchmark: DataFrame, most_items: int) -> Iterator[Items]:
    """All items (item_id, text) in blocks of about ``most_items``, which bounds what is sent to every task."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    n = -(-items.count() // most_items)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield Items.of([r.item_id for r in rows], [r.text for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame, most_items: int = 20_000) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item found in it, with the words edited.

    Null or empty texts match nothing, as do items of under three words. Each
    row that repeats a document or item is found again. Ids may be null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], _MATCH)
    for items in item_blocks(benchmark, most_items):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for span in text_spans(batch, "text"):
                    if rows := items.matches(span.column("text")):
                        doc, item, first, size, edits = map(list, zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [span.column("doc_id").take(pa.array(doc)), pa.array(item, pa.int64()), pa.array(first, pa.int64()), pa.array(size, pa.int32()), pa.array(edits, pa.int32())],
                            ["doc_id", "item_id", "first_word", "item_words", "edits"],
                        )

        found = found.unionAll(docs.mapInArrow(search, _MATCH))
    return found
