"""Language identification and the language model on small corpora of made-up words."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from entityframe.llm import language_id, language_model


def test_a_dictionary_holds_each_text_once(spark):
    texts = [f"text{chr(97 + i)} of its own" for i in range(20)]
    copies = [("en", t) for t in texts for _ in range(50)]
    found = language_id.learn(spark.createDataFrame([*copies, ("es", "uno"), (None, "x"), ("en", None)], "lang string, text string"))
    assert sorted(found) == ["en", "es"]
    assert sorted(found["en"].decode().replace(" of its own", "").split()) == [t.split()[0] for t in texts]


def test_the_model_learns_what_few_blocks_hold(spark):
    """Most blocks hold words in any order; in the last ones three kinds of words take turns, which word counts cannot tell."""
    rng = random.Random(3)
    plain = [(i, " ".join(f"r{rng.randrange(50)}" for _ in range(1500))) for i in range(30)]
    turns = [(i, " ".join(f"{'pqs'[k % 3]}{rng.randrange(10)}" for k in range(600))) for i in range(30, 32)]
    docs = spark.createDataFrame(plain + turns, "doc_id bigint, text string").repartitionByRange(32, "doc_id").withColumn("train", F.lit(True))
    scores, _ = language_model.fit_and_score(docs)
    gain = scores.where("doc_id >= 30").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 1.4


@pytest.fixture
def chain():
    """Start, transition and emission probabilities of three states and five classes."""
    rng = np.random.default_rng(5)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape) + 0.1)
    return share(3), share(3, 3), share(3, 5)


def paths(text, start, move, emit):
    """Every sequence of states for ``text`` with its probability."""
    for path in itertools.product(range(len(start)), repeat=len(text)):
        steps = [start[path[0]], *(move[a, b] for a, b in itertools.pairwise(path)), *(emit[s, c] for s, c in zip(path, text, strict=True))]
        yield path, math.prod(steps)


def test_counts_and_likelihood_equal_a_sum_over_all_paths(chain):
    texts = [[0, 3, 1, 1, 4, 2], [4], [2, 2, 0]]
    starts, moves, emissions, total = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5)), []
    for text in texts:
        found = list(paths(text, *chain))
        total.append(sum(p for _, p in found))
        for path, p in found:
            starts[path[0]] += p / total[-1]
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total[-1]
            for state, c in zip(path, text, strict=True):
                emissions[state, c] += p / total[-1]
    flat, sizes = np.array(sum(texts, [])), np.array([len(t) for t in texts])
    assert np.allclose(language_model.log_likelihood(flat, sizes, *chain), np.log(total))
    got = language_model.expected_counts(language_model.pieces(flat, sizes), *chain)
    for a, b in zip(got, (starts, moves, emissions, np.log(total).sum()), strict=True):
        assert np.allclose(a, b)


def test_long_texts_count_every_word_and_transition_once(chain):
    sizes = np.array([1000, 64, 65, 1])
    text = np.random.default_rng(1).integers(0, 5, sizes.sum())
    starts, moves, emissions, likelihood = language_model.expected_counts(language_model.pieces(text, sizes), *chain)
    assert np.isclose(starts.sum(), 4) and np.isclose(moves.sum(), (sizes - 1).sum())
    assert np.allclose(emissions.sum(0), np.bincount(text))
    start, move, emit = chain
    exact = []
    for words in np.split(text, np.cumsum(sizes)[:-1]):
        now, log = start * emit[:, words[0]], 0.0
        for c in words[1:]:
            log, now = log + math.log(now.sum()), now / now.sum() @ move * emit[:, c]
        exact.append(log + math.log(now.sum()))
    assert np.allclose(language_model.log_likelihood(text, sizes, *chain), exact)
    assert abs(likelihood - sum(exact)) < 0.001 * abs(sum(exact))


def test_word_counts_of_odd_texts(spark):
    """Null, empty, blank, repeated and very long texts, null and repeated ids, a column named like one of the model's, and no rows."""
    texts = [(1, "The cat", True), (2, None, True), (3, "", False), (None, " \t\n", True), (5, "the DOG new", False), (5, "the DOG new", False), (6, "cat " * 50_000, True)]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id bigint, text string, train boolean, words int")
    words = lambda text: [*(text or "").lower().split(), None]  # None: the end
    counts = Counter(w for _, text, train in texts if train for w in words(text))
    base = lambda text: sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words(text))
    expected = sorted((i or 0, len(words(t)), sum(w in counts for w in words(t)), round(base(t), 3)) for i, t, _ in texts)
    scores, model = language_model.fit_and_score(docs)
    rows = scores.collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows) == expected
    assert model.n_tokens == counts.total() and all(r.score < 0 for r in rows)
    assert language_model.fit_and_score(docs.limit(0))[0].count() == 0
