"""Ranked search against a plain ranking of made-up texts, and whitening against numpy's eigenvectors."""

import math
import random
import re

import numpy as np
import pytest

from entityframe.llm import ranked_search, whitening


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, item, most):
    split = {i: terms(t) for i, t in docs if terms(t)}
    n_docs, total, found = len(split), sum(map(len, split.values())), []
    for doc_id, words in split.items():
        score, m = 0, 10 + 90 * len(words) * n_docs // total
        for term in set(terms(item)) & set(words):
            df, tf = sum(term in w for w in split.values()), words.count(term)
            score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        if score > 0:
            found.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1)]


@pytest.mark.parametrize("most_items", [2, 5000])
def test_search_equals_a_plain_ranking(spark, most_items):
    rng = random.Random(6)
    words = ["The", "the", "É", "é", "x1", "a-b", "c_d", "日本", "rare", "Zoo", "zoo!", "--"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "rare " * 20_000), (205, docs[3][1]), (204, docs[3][1])]
    items = [(1, "the rare zoo"), (2, "É é a"), (3, None), (4, "unknown"), (5, "A-B x1 日本 the the"), (5, "A-B x1 日本 the the"), (None, "zoo")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    got = {}
    for r in ranked_search.search(df, spark.createDataFrame(items, "item_id bigint, text string"), 10, most_items).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    expected = {i: plain_ranking(docs, t, 10) for i, t in items}
    assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, rows in expected.items() if rows}
    assert ranked_search.search(df.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


def test_eigenvalues_are_counted_and_found():
    rng = np.random.default_rng(2)
    for values in ([5.0, 4, 3, 2, 1], [3.0, 3, 3, 1, 0], [1e6, 1, 1e-3, 1e-3 + 1e-9, 0], [0.0] * 5, [7.0, 0, 0, 0, 0]):
        q, _ = np.linalg.qr(rng.normal(size=(5, 5)))
        a = q @ np.diag(values) @ q.T
        a = (a + a.T) / 2
        for shift in (0.5, 2.5, 3.5, 1e7):
            assert whitening.eigenvalues_above(a, shift) == sum(v > shift for v in values)
            assert whitening.eigenvalues_above(-a, -shift) == sum(v < shift for v in values)
        found, vectors = whitening.leading_eigenpairs(a, 4)
        assert np.allclose(found, [v for v in values if v > 0][:4], rtol=1e-9, atol=1e-15 * max(values))
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-12 * max(1, *values))


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0] @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)] + [(7, x[7].tolist(), "again"), (None, x[8].tolist(), "")]
    bad = [(900, None, ""), (901, [float("nan")] * 6, ""), (902, [None] * 6, ""), (903, [float("inf")] * 6, ""), (904, [], ""), (905, [1.0], "")]
    df = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>, whitened string").repartition(4)
    whole = np.floor(64 * np.array([np.array(v, np.float32) for _, v, _ in rows], float)).astype(np.int64) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    values, vectors = np.linalg.eigh(np.cov(whole.T.astype(float), bias=True))
    got = whitening.whiten(df, most=4).collect()
    assert len(got) == 4 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    by_id = {i: row for row, (i, _, _) in enumerate(rows) if i not in (7, None)}
    for k in range(1, 5):
        mine = [r for r in got if r.component == k and r.vec_id in by_id]
        at = [by_id[r.vec_id] for r in mine]
        expected = (whole[at] - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(abs(np.dot(expected, [r.whitened for r in mine])), np.dot(expected, expected))
        assert np.allclose([r.explained for r in mine], values[-k] / values.sum())
        assert [r.deviation for r in mine] == [int(((n * whole[a] - sums) ** 2).sum()) for a in at]
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id = 8")).count() == 0
