"""A quality classifier: word vectors by random indexing, pooled for each document, and a small neural network.

Every word and every word shape (its classes of characters, and whether it
repeats the word before) has a fixed random vector. Its learned vector is
the sum of the random vectors of the words around it, so words used alike
are alike. A document is the mean of its words' and shapes' vectors; a network
with one hidden layer turns that into a probability, with a temperature fitted
on rows that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.llm.tables import stored
from entityframe.llm.words import WHITE_SPACE, run_hashes, text_bytes, text_spans, word_hashes

WORD_BUCKETS, SHAPE_BUCKETS, SIZE = 1 << 14, 1 << 11, 32
_POOL = 1 << 14


def _classes() -> np.ndarray:
    """For each byte its class: a, A, 0, one for all of other scripts, or the byte itself."""
    out = np.arange(256, dtype=np.uint8)
    out[97:123], out[65:91], out[48:58], out[128:] = 97, 65, 48, 97
    return out


_CLASS = _classes()
_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bucket and shape bucket of each word, and the texts' n + 1 offsets."""
    words, bounds = word_hashes(texts)
    data, byte_bounds = text_bytes(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), bounds
    kind = np.where(_SPACE[data], 32, _CLASS[data]).astype(np.uint8)
    keep = np.ones(len(kind), bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[byte_bounds[:-1][byte_bounds[:-1] < len(kind)]] = True
    kind = kind[keep]
    inside = kind != 32
    first = np.flatnonzero(keep)
    starts_text = np.isin(first, byte_bounds[:-1])
    begins = inside & (np.concatenate([[True], ~inside[:-1]]) | starts_text)
    ends = inside & np.concatenate([(~inside | starts_text)[1:], [True]])
    numbers = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    shapes = run_hashes(kind, np.flatnonzero(begins), np.flatnonzero(ends) + 1, numbers)
    repeats = np.concatenate([[False], words[1:] == words[:-1]])
    repeats[bounds[:-1][bounds[:-1] < len(words)]] = False
    shapes = (shapes ^ (repeats * np.uint64(0x5555))) % np.uint64(SHAPE_BUCKETS)
    return (words % np.uint64(WORD_BUCKETS)).astype(np.int64), shapes.astype(np.int64) + WORD_BUCKETS, bounds


def random_vectors() -> np.ndarray:
    """A fixed vector for each bucket, with four entries of 1 or -1."""
    rng = np.random.default_rng(3)
    n = WORD_BUCKETS + SHAPE_BUCKETS
    out = np.zeros((n, SIZE), np.float32)
    np.put_along_axis(out, rng.random((n, SIZE)).argsort(1)[:, :4], rng.choice([-1, 1], (n, 4)).astype(np.float32), 1)
    return out


def context_sums(texts: pa.Array, sums: np.ndarray, index: np.ndarray) -> None:
    """Add to each bucket's row of ``sums`` the random vectors of the words and shapes beside it."""
    words, shapes, bounds = tokens(texts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for lo in range(0, len(words), _POOL):
        hi = min(lo + _POOL, len(words))
        around = np.zeros((hi - lo, SIZE), np.float32)
        for step in (-1, 1):
            beside = np.clip(np.arange(lo, hi) + step, 0, len(words) - 1)
            here = (text[beside] == text[lo:hi]) & (beside != np.arange(lo, hi))
            around[here] += index[words[beside[here]]] + index[shapes[beside[here]]]
        for buckets in (words[lo:hi], shapes[lo:hi]):
            order = buckets.argsort(kind="stable")
            distinct, at = np.unique(buckets[order], return_index=True)
            sums[distinct] += np.add.reduceat(around[order], at, axis=0)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text the means of its words' and of its shapes' vectors, and its length."""
    words, shapes, bounds = tokens(texts)
    n = np.diff(bounds)
    out = np.zeros((len(n), 2 * SIZE + 1), np.float32)
    doc = np.repeat(np.arange(len(n)), n)
    for lo in range(0, len(words), _POOL):
        docs, at = np.unique(doc[lo : lo + _POOL], return_index=True)
        out[docs, :SIZE] += np.add.reduceat(vectors[words[lo : lo + _POOL]], at, axis=0)
        out[docs, SIZE:-1] += np.add.reduceat(vectors[shapes[lo : lo + _POOL]], at, axis=0)
    out /= np.maximum(n, 1)[:, None]
    out[:, -1] = np.log1p(n) / 10
    return out


@dataclass
class Network:
    """Two layers: inputs to tanh units to one logit, divided by the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 3e-3) -> Network:
    """Train on four fifths of the rows by Adam; fit the temperature on the rest."""
    rng = np.random.default_rng(9)
    order = rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    net = Network(x.mean(0), x.std(0) + 1e-3, layers)
    z = (x - net.mean) / net.scale
    first, second, step = [0 * w for w in layers], [0 * w for w in layers], 0
    for _ in range(epochs):
        rng.shuffle(train)
        for lo in range(0, len(train), 256):
            rows, step = train[lo : lo + 256], step + 1
            h = np.tanh(z[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -50, 50))) - y[rows, None]) / len(rows)
            back = error @ layers[2].T * (1 - h * h)
            for k, g in enumerate([z[rows].T @ back, back.sum(0), h.T @ error, error.sum(0)]):
                g = g + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                layers[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = net.logits(x[held]), 2 * y[held] - 1
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -sign * logits / t).mean())
    return net


@dataclass
class Classifier:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that ``text`` has label 1. Null and empty texts are scored alike."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch([texts], ["text"])
            found = [self.network.probabilities(pooled(span.column("text"), self.vectors)) for span in text_spans(batch, "text")]
            return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

        return probability(text)


def learn(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> Classifier:
    """Fit on documents (doc_id, text) whose ``labels`` (doc_id, label 0 or 1) are known.

    Word vectors are summed over all documents. The network learns from at
    most ``most_labelled`` labelled ones, chosen by hash; null labels are left
    out, and of a document's several labels the least counts. Only the word
    vectors and one pooled vector for each of these documents reach the
    driver. Without any labels every score is one half.
    """
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label")), "quality-sample")
    index = random_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(index)
        for batch in batches:
            for span in text_spans(batch, "text"):
                context_sums(span.column("text"), sums, index)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(index.size)
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # Every task sends one table of sums; a few tasks add them up before the driver does.
    parts = docs.select("text").mapInArrow(contexts, "sums binary").repartition(8).mapInArrow(merged, "sums binary")
    sums = sum((np.frombuffer(r.sums).reshape(index.shape) for r in parts.toLocalIterator()), np.zeros(index.shape))
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    vectors = (sums / np.maximum(length, 1) + index / 2).astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch, "text"):
                rows = [x.tobytes() for x in pooled(span.column("text"), vectors)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), span.column("label")], ["x", "label"])

    rows = sample.mapInArrow(features, "x binary, label int").toPandas()
    if rows.empty:
        width = 2 * SIZE + 1
        return Classifier(vectors, Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1).astype(np.float64)
    order = np.lexsort([*x.T[:3], rows["label"]])  # the same model whatever the order of the rows
    return Classifier(vectors, fit_network(x[order], rows["label"].to_numpy(float)[order]))
