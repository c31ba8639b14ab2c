"""Comparisons with brute force over small corpora of made-up words."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from entityframe.llm import decontaminate, line_dedup, shingle_join
from entityframe.llm.words import word_hashes


def shingles(text):
    words = re.findall("[^ \t-\r]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def similar(a, b):
    return 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    line = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))
    shared = line() + " a b c d e f g"
    texts = []
    for _ in range(40):
        lines = [line() for _ in range(3)] + [shared]
        texts.append("\n".join(lines))
        for _ in range(rng.randint(0, 6)):
            changed = texts[-1].split(" ")
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
    texts += [None, "", " \n ", "one", "One", "one two", "one two three four five", "X " * 3000]
    return list(enumerate(texts))


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = {i: shingles(t) for i, t in corpus}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if least[b] < least[a] and sets[a] and sets[b] and similar(sets[a], sets[b]):
                    least[a], changed = least[b], True
    docs = spark.createDataFrame([(i, t, 1) for i, t in corpus], "doc_id bigint, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}


def test_similar_texts_are_linked_where_the_first_of_their_group_is_like_neither(spark, monkeypatch):
    """All shingles count as equally frequent, as in a large corpus, so those that differ may come last."""
    monkeypatch.setattr(shingle_join, "shingle_counts", lambda docs, shingles: np.ones(1 << 20, np.uint16))
    docs, want = [], {}
    for i in range(0, 1200, 3):
        words = [f"t{i}w{k}" for k in range(24)]
        docs += [(i, " ".join(words[:21] + ["other"] + words[22:])), (i + 1, " ".join(words)), (i + 2, " ".join(words[:23] + ["other"]))]
        want |= {i: i, i + 1: i + 1, i + 2: i + 1}
    found = shingle_join.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_repeated_lines_equal_brute_force(spark, corpus):
    seen, want = [], set()
    for i, text in corpus:
        for k, line in enumerate((text or "").split("\n")):
            if found := shingles(line):
                if any(similar(found, s) for s in seen):
                    want.add((i, k))
                seen.append(found)
    docs = spark.createDataFrame(corpus, "doc_id bigint, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text in corpus:
        lines = (text or "").split("\n")
        left = [line for k, line in enumerate(lines) if (i, k) not in want]
        if len(left) == len(lines):
            assert cleaned[i] == text
        else:
            assert cleaned.get(i, "") == ("\n".join(left) if "".join(left).strip() else "")


def test_edited_passages_are_found(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(12, 60)))) for i in range(60)]
    docs, want = [], {}
    for i, passage in items:
        own, edits = passage.split(" "), rng.randint(0, 3)
        for at in rng.sample(range(len(own)), edits):
            own[at] = rng.choice([own[at] + " extra", "other", ""])
        around = lambda: [rng.choice(words) for _ in range(rng.randint(0, 80))]
        docs.append((i, " ".join(around() + own + around())))
        if edits <= decontaminate.most_edits(np.array(len(passage.split(" ")))):
            want[i, i] = edits
    docs += [(100 + k, " ".join(rng.choice(words) for _ in range(300))) for k in range(60)] + [(200, None), (201, ""), (202, "v1 v2")]
    items += [(98, None), (99, "v1 v2"), (97, "")]
    found = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), most_items=25
    ).collect()
    got = {(r.doc_id, r.item_id): r.edits for r in found}
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want)
    assert all(e <= want[k] for k, e in got.items())


def test_documents_without_an_id_are_dropped_for_a_benchmark_passage(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog at noon"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} again"), (None, "nothing of it"), (1, None), (2, item), (2, "another text")], "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {(None, "nothing of it"), (1, None), (2, "another text")}


def test_items_with_one_opening_share_their_windows():
    rng = random.Random(7)
    opening = " ".join(f"o{i}" for i in range(8))
    items = [f"{opening} {' '.join(f'v{rng.randrange(10**6)}' for _ in range(24))}" for _ in range(500)]
    known = decontaminate.Items.of(list(range(500)), items)
    text = f"before {opening} and {items[3]} {opening} after"
    doc, _, _ = known.windows(*word_hashes(pa.array([text])))
    assert len(doc) < 100
    assert [m[1] for m in known.matches(pa.array([text]))] == [3]


def test_odd_items_and_documents(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"x {item}", 5), (1, f"x {item}", 5), (None, item, 5), (2, "one two", 5)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(7, item, 1), (7, item, 1), (None, item, 1), (-1, "other words are here", 1)], "item_id bigint, text string, doc_id int")
    found = decontaminate.find_passages(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id or 0) for r in found) == sorted((d, i) for d in (1, 1, 0) for i in (7, 7, 0))


def test_passage_edits():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 2, 7, 4, 9])
    assert decontaminate.passage_edits(item, text)[0] == 1
    assert decontaminate.passage_edits(item, np.array([], int))[0] == 4
    assert decontaminate.Items.of([1], ["a b c d"]).matches(pa.array(["x a b c d y", None]))[0][:2] == (0, 1)


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert shingle_join.near_duplicates(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert decontaminate.find_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_marks_differ_in_no_more_bits_than_sets_in_tokens():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [rng.choice(pool, n, replace=False) for n in (1, 1, 2, 40, 41, 64, 65, 200, 299, 300)]
    marks = line_dedup._marks(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]]))
    for x, of_x in zip(sets, marks, strict=True):
        for y, of_y in zip(sets, marks, strict=True):
            assert int(of_x ^ of_y).bit_count() <= len(np.setxor1d(x, y))
    assert len(line_dedup._marks(pool[:0], np.zeros(0, np.int64))) == 0


def test_lines_alike_only_to_later_ones_at_a_shared_token_are_found(spark):
    words = [f"w{i}" for i in range(60)]
    other = words[:12] + [f"x{i}" for i in range(48)]
    lines = [" ".join(other), " ".join(words), " ".join(words[:-1] + ["end"]), " ".join(["start"] + words[1:])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0), (3, 0)}
