"""A hidden Markov language model over words.

The model emits word classes: each of the most frequent words is a class of
its own, all others share classes by how they end. A word's probability
within its class follows its count, with one more for an unseen word. So the
model itself has a fixed size, while counts cover every word of the corpus.

1. ``encode`` turns documents into blocks: the distinct words of a few MB of
   text, and the text as numbers of those words. Later passes read blocks only.
2. Word counts of all training documents are summed over the blocks.
3. Baum-Welch starts from a small sample of all blocks; then each round adds up
   expected counts over all training blocks in Spark, until the likelihood
   settles.
4. Scoring looks up each block's words in the counts by a join, and runs the
   scaled forward recursion over each whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.llm.tables import stored
from entityframe.llm.words import WHITE_SPACE, runs, text_bytes, text_spans, word_hashes

END = 0  # stands for the end of a document among the word hashes
TOP_WORDS, ENDINGS, STATES = 2048, 1024, 8
_CHUNK = 64
# The larger a block, the fewer times a word has to be counted and looked up.
_BLOCK_BYTES = 12 << 20

_BLOCKS = pa.schema([
    ("block", pa.int64()), ("chunks", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.binary()), ("sizes", pa.binary()),
    ("text", pa.binary()), ("words", pa.list_(pa.int64())), ("endings", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64())),
])
_BLOCKS_DDL = "block bigint, chunks bigint, doc_ids array<bigint>, train binary, sizes binary, text binary, words array<bigint>, endings array<int>, counts array<bigint>"


def _endings(texts: pa.Array) -> np.ndarray:
    """A class from 0 to ENDINGS - 1 for each word, by its last three bytes."""
    data, bounds = text_bytes(texts)
    starts, ends = runs(~np.isin(np.arange(256), list(WHITE_SPACE))[data], bounds)

    def low(back: int) -> np.ndarray:
        """The byte that many places from each word's end, in lower case; 0 before its start."""
        byte = data[np.maximum(ends - back, 0)].astype(np.int64)
        return np.where(ends - back >= starts, byte + 32 * ((byte >= 65) & (byte <= 90)), 0)

    return (low(1) * 961 + low(2) * 31 + low(3)) % ENDINGS


def _text(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i4")


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text, train): each text's words and one end, as numbers into the block's distinct words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for span in text_spans(batch, "text", _BLOCK_BYTES):
                hashes, bounds = word_hashes(span.column("text"))
                hashes = np.insert(np.where(hashes == END, np.uint64(1), hashes), bounds[1:], np.uint64(END))
                endings = np.insert(_endings(span.column("text")), bounds[1:], 0)
                sizes = np.diff(bounds) + 1
                words, first, text = np.unique(hashes, return_index=True, return_inverse=True)
                train = np.array(span.column("train").fill_null(False).to_pylist(), bool)
                counts = np.bincount(text[np.repeat(train, sizes)], minlength=len(words))
                order = np.argsort(-np.bincount(text), kind="stable")  # small numbers for frequent words compress better
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "chunks": int((-(-sizes[train] // _CHUNK)).sum()), "doc_ids": span.column("doc_id").to_pylist(), "train": train.tobytes(), "sizes": sizes.astype("<i4").tobytes(),
                    "text": zstandard.compress(rank[text].astype("<i4").tobytes(), 1), "words": words.view(np.int64)[order], "endings": endings[first][order], "counts": counts[order],
                }], _BLOCKS)
                number += 1

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "train")
    return rows.mapInArrow(blocks, _BLOCKS_DDL)


def count_words(blocks: DataFrame) -> DataFrame:
    """word, ending and how often it occurs in training documents (at least once)."""
    rows = blocks.select(F.inline(F.arrays_zip("words", "endings", "counts"))).where("counts > 0")
    return rows.groupBy(F.col("words").alias("word")).agg(F.min("endings").alias("ending"), F.sum("counts").alias("n"))


@dataclass
class Model:
    """Start, transition and emission probabilities, and what turns a word into its class and share of it."""

    top: dict[int, int]  # word hash to class, for the most frequent words
    ending_total: np.ndarray  # for each ending: occurrences and distinct words of the others, plus one
    n_tokens: int
    n_words: int
    start: np.ndarray | None = None
    move: np.ndarray | None = None
    emit: np.ndarray | None = None

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return np.array([self.top.get(w, TOP_WORDS + e) for w, e in zip(words.tolist(), endings.tolist(), strict=True)], np.int64)


def _chunks(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of ``_CHUNK`` classes, filled up with -1; and the text that each row is from."""
    n = -(-sizes // _CHUNK)
    rows = np.full((int(n.sum()), _CHUNK), -1, np.int64)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows.ravel()[inside + np.repeat((np.cumsum(n) - n) * _CHUNK, sizes)] = text
    return rows, np.repeat(np.arange(len(sizes)), n)


def pieces(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The texts' chunks, each after the class that stands before it (-1 where a text begins)."""
    rows, doc = _chunks(text, sizes)
    before = np.full((len(rows), 1), -1)
    goes_on = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    before[goes_on, 0] = rows[goes_on - 1, -1]
    return np.concatenate([before, rows], 1)


def expected_counts(rows: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, transitions and emissions over ``pieces`` (one step of Baum-Welch), by scaled forward and backward passes; and their log-likelihood.

    Only a text's first piece starts from ``start``. Any other goes on from the
    word before it, whose state follows from that word and from how often the
    model is in each state in the long run. So every word and every transition
    of a text counts once, and pieces need nothing from each other.
    """
    n_states, n_classes = emit.shape
    chance = np.concatenate([emit.T, np.ones((1, n_states))])  # class -1: nothing there
    first, moves, emissions = np.zeros(n_states), np.zeros_like(move), np.zeros((n_classes + 1, n_states))
    likelihood = 0.0
    usual = start @ np.linalg.matrix_power(move, 1024)
    for lo in range(0, len(rows), 1024):
        before, x = rows[lo : lo + 1024, 0], rows[lo : lo + 1024, 1:]
        begins = before < 0
        lead = usual * chance[before]
        lead /= lead.sum(1, keepdims=True)
        seen = chance[x.T]
        ahead = np.empty((_CHUNK, len(x), n_states))
        scale = np.empty((_CHUNK, len(x), 1))
        now = lead
        for t in range(_CHUNK):
            now = now @ move
            if t == 0:
                now[begins] = start
            now = now * seen[t]
            scale[t] = now.sum(1, keepdims=True)
            now = ahead[t] = now / scale[t]
        likelihood += float(np.log(scale).sum())
        back = np.ones((len(x), n_states))
        share = np.empty((_CHUNK, len(x), n_states))
        for t in range(_CHUNK - 1, -1, -1):
            share[t] = ahead[t] * back
            seen_back = seen[t] * back / scale[t]
            moved = (x[:, t] >= 0) if t else ~begins
            moves += move * ((ahead[t - 1] if t else lead).T @ (seen_back * moved[:, None]))
            back = seen_back @ move.T
        first += share[0][begins].sum(0)
        cells = x.T.ravel() % (n_classes + 1)
        for k in range(n_states):
            emissions[:, k] += np.bincount(cells, share[:, :, k].ravel(), n_classes + 1)
    return first, moves, emissions[:-1].T, likelihood


def _reestimated(first: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    norm = lambda x, least: (x + least) / (x + least).sum(-1, keepdims=True)
    return norm(first, 0.1), norm(moves, 0.1), norm(emissions, 0.01)


def _settled(state: tuple, expected: Callable[[tuple], tuple], n_words: float, least_gain: float) -> tuple:
    """``state`` after as many rounds of Baum-Welch as raise the mean log-likelihood of a word by more than ``least_gain``."""
    before = -np.inf
    while True:
        *counts, likelihood = expected(state)
        state = _reestimated(*counts)
        if not likelihood - before > least_gain * n_words:
            return state
        before = likelihood


def log_likelihood(text: np.ndarray, sizes: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Natural logarithm of each text's exact probability.

    Each chunk's steps are multiplied into one matrix, all chunks at once; a
    text's matrices then carry its forward vector on, scaled at every chunk.
    """
    rows, doc = _chunks(text, sizes)
    n_states = len(start)
    chance = np.concatenate([emit.T, np.ones((1, n_states))])
    steps, logs = np.empty((len(rows), n_states, n_states)), np.zeros(len(rows))
    is_first = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, bool)
    for lo in range(0, len(rows), 512):
        x = rows[lo : lo + 512]
        now = np.where(is_first[lo : lo + 512, None, None], np.eye(n_states), move) * chance[x[:, 0]][:, None]
        for t in range(1, _CHUNK):
            there = (x[:, t] >= 0)[:, None, None]
            moved = (now.reshape(-1, n_states) @ move).reshape(now.shape) * chance[x[:, t]][:, None]
            now = np.where(there, moved, now)
            if t % 8 == 7 or t == _CHUNK - 1:
                scale = now.max((1, 2), keepdims=True)
                now = now / scale
                logs[lo : lo + 512] += np.log(scale[:, 0, 0])
        steps[lo : lo + 512] = now
    n = -(-sizes // _CHUNK)
    at, out = np.cumsum(n) - n, np.zeros(len(sizes))
    ahead = np.broadcast_to(start, (len(sizes), n_states)).copy()
    for k in range(int(n.max(initial=0))):
        live = np.flatnonzero(n > k)
        now = np.einsum("di,dij->dj", ahead[live], steps[at[live] + k])
        scale = now.sum(1)
        ahead[live] = now / scale[:, None]
        out[live] += np.log(scale) + logs[at[live] + k]
    return out


def train(blocks: DataFrame, counts: DataFrame, least_gain: float = 0.0001, sample_chunks: int = 1 << 15) -> Model:
    """Fit on all training documents until a round raises a word's mean log-likelihood by no more than ``least_gain``.

    The first rounds see about ``sample_chunks`` chunks, drawn at random from all blocks; the others see everything.
    The sample's rounds cost little and go on to a tenth of ``least_gain``, so few of the others are needed.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(TOP_WORDS).select("word", "ending", "n").collect()
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    endings = np.ones(ENDINGS)
    for r in totals:
        endings[r.ending] += r.n + r.words
    for r in top:
        endings[r.ending] -= r.n + 1
    model = Model({r.word: i for i, r in enumerate(top)}, endings, sum(r.n for r in totals), sum(r.words for r in totals))

    def chunks(words: np.ndarray, endings: np.ndarray, row: dict) -> np.ndarray:
        sizes, kept = np.frombuffer(row["sizes"], "<i4").astype(np.int64), np.frombuffer(row["train"], bool)
        text = model.classes(words, endings)[_text(row["text"])]
        return pieces(text[np.repeat(kept, sizes)], sizes[kept])

    rng = np.random.default_rng(17)
    n_classes = TOP_WORDS + ENDINGS
    state = _reestimated(np.ones(STATES), np.eye(STATES) * 20 + 1, rng.random((STATES, n_classes)) + 0.5)
    columns = ["train", "sizes", "text", "words", "endings"]

    def block_chunks(batch: pa.RecordBatch, i: int) -> np.ndarray:
        return chunks(*(batch.column(c)[i].values.to_numpy() for c in columns[3:]), {c: batch.column(c)[i].as_py() for c in columns[:3]})

    share = sample_chunks / max(blocks.agg(F.sum("chunks")).first()[0] or 0, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = block_chunks(batch, i)
                drawn = found[np.random.default_rng(batch.column("block")[i].as_py()).random(len(found)) < share]
                yield pa.RecordBatch.from_arrays([pa.array([drawn.astype("<i2").tobytes()], pa.binary())], ["chunks"])

    drawn = blocks.select("block", *columns).mapInArrow(draw, "chunks binary").toArrow()["chunks"].to_pylist()
    sample = np.frombuffer(b"".join(drawn), "<i2").astype(np.int64).reshape(-1, _CHUNK + 1)
    state = _settled(state, lambda state: expected_counts(sample, *state), (sample[:, 1:] >= 0).sum(), least_gain / 10)

    def expected_in_all(state: tuple) -> tuple:
        sizes = [STATES, STATES * STATES, STATES * n_classes, 1]

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(sizes))
            for batch in batches:
                for i in range(batch.num_rows):
                    total += np.concatenate([np.ravel(x) for x in expected_counts(block_chunks(batch, i), *state)])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

        sums = blocks.select(*columns).mapInArrow(expected, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(sum(sizes))
        total[sums["cell"]] = sums["n"]
        first, moves, emissions, likelihood = np.split(total, np.cumsum(sizes)[:-1])
        return first, moves.reshape(STATES, STATES), emissions.reshape(STATES, n_classes), float(likelihood[0])

    state = _settled(state, expected_in_all, model.n_tokens, least_gain)
    model.start, model.move, model.emit = state
    return model


def score(blocks: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (by word counts alone) and score, both log10 of the text's probability.

    Only words outside the model's own list are looked up by a join; each block gets back its own words' counts.
    """
    rare = blocks.select("block", F.posexplode("words").alias("at", "word"))
    known = counts.select("word", "n")
    found = rare.join(known, "word").groupBy("block").agg(F.collect_list(F.struct("at", "n")).alias("found"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, endings = (batch.column(c)[i].values.to_numpy() for c in ("words", "endings"))
                n = np.zeros(len(words))
                if batch.column("found")[i].is_valid:
                    pairs = batch.column("found")[i].values
                    n[pairs.field("at").to_numpy()] = pairs.field("n").to_numpy()
                classes = model.classes(words, endings)
                within = np.where(classes < TOP_WORDS, 0.0, np.log10((n + 1) / model.ending_total[endings]))
                base = np.log10((n + 1) / (model.n_tokens + model.n_words + 1))
                text = _text(batch.column("text")[i].as_py())
                sizes = np.frombuffer(batch.column("sizes")[i].as_py(), "<i4").astype(np.int64)
                at = np.cumsum(sizes) - sizes
                add = lambda x: np.add.reduceat(x[text], at)
                likelihood = log_likelihood(classes[text], sizes, model.start, model.move, model.emit) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(sizes), pa.array(add((n > 0).astype(np.int64))), pa.array(add(base)), pa.array(likelihood + add(within))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    rows = blocks.select("block", "doc_ids", "sizes", "text", "words", "endings").join(found, "block", "left")
    return rows.drop("block").mapInArrow(scores, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def fit_and_score(docs: DataFrame) -> tuple[DataFrame, Model]:
    """Train on the rows of ``docs`` (doc_id, text, train) that say so, and score all of them.

    A null or empty text is one end token. Rows that repeat a document count
    and are scored each for itself. Without training rows every word is new.
    """
    blocks = stored(encode(docs), "word-blocks")
    counts = stored(count_words(blocks), "word-counts")
    model = train(blocks, counts)
    return score(blocks, counts, model), model
