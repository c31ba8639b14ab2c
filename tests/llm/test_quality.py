"""The quality classifier on made-up texts: what a text's score rests on, and whether it learns."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from entityframe.llm import quality

TEXTS = ["One two  two\nthree", "three, THREE", "", None, "x", " ", "a b a b", "two two"]


def test_each_text_counts_alone():
    vectors = quality.random_vectors()
    together = quality.pooled(pa.array(TEXTS), vectors)
    alone = np.concatenate([quality.pooled(pa.array([t], pa.string()), vectors) for t in TEXTS])
    assert np.array_equal(together, alone)


def test_contexts_are_the_neighbours_within_a_text():
    index, sums = quality.random_vectors(), np.zeros_like(quality.random_vectors())
    quality.context_sums(pa.array(TEXTS), sums, index)
    expected = np.zeros_like(index)
    for text in TEXTS:
        words, shapes, _ = quality.tokens(pa.array([text], pa.string()))
        for i in range(len(words)):
            for j in (i - 1, i + 1):
                if 0 <= j < len(words):
                    for bucket in (words[i], shapes[i]):
                        expected[bucket] += index[words[j]] + index[shapes[j]]
    assert np.array_equal(sums, expected)


def test_learns_and_scores_odd_texts(spark):
    rng = random.Random(1)
    word = {1: ["river", "stone", "walks", "under", "light"], 0: ["BUY!!", "$$$", "click>>", "n0w", "fr33"]}
    docs = [(i, " ".join(rng.choices(word[i % 2], k=rng.randrange(5, 30))), "own") for i in range(400)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, "river " * 50_000, ""), (7, docs[7][1], "copy"), (None, "stone walks", "")]
    table = spark.createDataFrame(docs + odd, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1)], "doc_id bigint, label int")
    model = quality.learn(table, labels)
    scores = table.select("doc_id", model.score(F.col("text")).alias("score")).collect()
    held = {r.doc_id: r.score for r in scores if r.doc_id is not None and 200 <= r.doc_id < 400}
    assert np.mean([(s >= 0.5) == i % 2 for i, s in held.items()]) > 0.95
    assert len(scores) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    nothing = quality.learn(table.limit(0), labels)
    assert {r.score for r in table.select(nothing.score(F.col("text")).alias("score")).collect()} == {0.5}
