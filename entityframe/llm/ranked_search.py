"""Ranking all documents for each of many search items, with the roles of index and query reversed.

The items are few and the documents many, so an inverted index over the items'
terms goes to every task and the documents stream through it:

1. ``count_terms`` splits each document once and keeps its length and how often
   it has each of the items' terms.
2. The documents that hold a term are counted over all documents.
3. ``rank`` adds up each document's score for every item that shares a term with
   it. Each task keeps a heap of the best documents for each item; the heaps
   are merged at the end.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
count as a-z. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityframe.llm.tables import stored
from entityframe.llm.words import run_hashes, runs, text_bytes, text_spans

_RANKED = "item_id bigint, item bigint, doc_id bigint, score bigint"
# A document without an id comes after all others of its score.
_LAST = 1 << 63


def _term_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte belongs to a term, and a fixed random number for each byte (equal for A and a)."""
    inside = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        inside[first : last + 1] = True
    numbers = np.random.default_rng(29).integers(1, 1 << 63, 256, dtype=np.uint64)
    numbers[0x41:0x5B] = numbers[0x61:0x7B]
    return inside, numbers


_INSIDE, _NUMBERS = _term_bytes()


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in text order, and n + 1 offsets: text i has the terms from offset i to offset i + 1."""
    data, bounds = text_bytes(texts)
    starts, ends = runs(_INSIDE[data], bounds)
    return run_hashes(data, starts, ends, _NUMBERS), np.searchsorted(starts, bounds)


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index over items: for each term (ascending hashes) the items that hold it."""

    item_ids: list[int | None]
    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, item_ids: list[int | None], texts: list[str | None]) -> ItemIndex:
        hashes, bounds = term_hashes(pa.array(texts, pa.string()))
        item = np.repeat(np.arange(len(texts)), np.diff(bounds))
        pairs = np.unique(np.rec.fromarrays([hashes, item], names="term,item"))
        terms, first = np.unique(pairs["term"], return_index=True)
        return cls(item_ids, terms, np.append(first, len(pairs)), pairs["item"].astype(np.int64))

    def scores(self, doc: np.ndarray, values: np.ndarray, term: np.ndarray, n_docs: int) -> np.ndarray:
        """documents x items: for each item the sum of the ``values`` of the terms that it shares with the document."""
        n = np.diff(self.bounds)[term]
        posting = np.arange(n.sum()) + np.repeat(self.bounds[term] - np.cumsum(n) + n, n)
        cell = np.repeat(doc, n) * len(self.item_ids) + self.items[posting]
        # Doubles are exact up to 2**53: some 350,000 terms that a document and an item share.
        sums = np.bincount(cell, np.repeat(values, n), n_docs * len(self.item_ids))
        return sums.astype(np.int64).reshape(n_docs, len(self.item_ids))


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """doc_id, n (its terms with repeats), and the ``terms`` of the index that it holds with their ``counts``; only documents with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = len(index.terms)
        for batch in batches:
            for span in text_spans(batch, "text"):
                hashes, bounds = term_hashes(span.column("text"))
                n = np.diff(bounds)
                at = np.searchsorted(index.terms, hashes)
                hit = np.flatnonzero(index.terms[np.minimum(at, terms - 1)] == hashes) if terms else np.zeros(0, np.int64)
                doc = np.searchsorted(bounds, hit, side="right") - 1
                cells, counts = np.unique(doc * max(terms, 1) + at[hit], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(n) + 1) * max(terms, 1))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                found = [span.column("doc_id"), pa.array(n), lists(cells % max(terms, 1)), lists(counts)]
                yield pa.RecordBatch.from_arrays(found, ["doc_id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def rank(counted: DataFrame, index: ItemIndex, most: int) -> DataFrame:
    """The ``most`` best of ``counted`` documents for each item: item_id, item (its number in the index), doc_id, score."""
    totals = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    held = np.zeros(len(index.terms), np.int64)
    held[holding["term"]] = holding["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.item_ids]
        least = np.ones(len(heaps), np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                part = batch.slice(lo, 64)
                terms, counts = part.column("terms"), part.column("counts")
                doc = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * part.column("n").to_numpy() * totals.docs // totals.terms
                scores = index.scores(doc, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc])), term, part.num_rows)
                ids = part.column("doc_id").to_pylist()
                for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least)), strict=True):
                    entry, heap = (int(scores[row, item]), -(_LAST if ids[row] is None else ids[row])), heaps[item]
                    if len(heap) < most:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == most:
                        least[item] = heap[0][0]
        rows = [(index.item_ids[i], i, None if d == -_LAST else -d, s) for i, heap in enumerate(heaps) for s, d in heap]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item_id", "item", "doc_id", "score"])

    return counted.mapInArrow(best, _RANKED)


def search(docs: DataFrame, items: DataFrame, most: int = 10, most_items: int = 5_000) -> DataFrame:
    """For each of ``items`` (item_id, text) its ``most`` best ``docs`` (doc_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones are ranked by document id. Equal
    rows of ``items`` count once; two texts with one id are ranked each for
    itself. Null and empty texts hold no term. Rows that repeat a document are
    documents of their own. Items are searched in blocks of about
    ``most_items``, which bounds what every task holds.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // most_items))
    found = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex.of([r.item_id for r in rows], [r.text for r in rows])
        ranked = rank(stored(count_terms(docs, index), "term-counts"), index, most)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found = found.unionAll(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
