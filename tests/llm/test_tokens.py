import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from entityframe.llm import packing, token_files
from entityframe.llm.token_ids import Encoder
from entityframe.session import work_dir


def expected_ids(tokenizer, texts, end):
    found = Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids + [end] for x in found]


def test_encoder_equals_the_tokenizer(tokenizer, odd_texts):
    texts = [t for _, t in odd_texts if not t or "<|" not in t] * 2
    texts += [a + s + b for a in ("x ", "y.\n", "z\n ") for b in ("it's", " 'a", "\n\n", "　b") for s in ("", " ", "\n\n\t")]
    for most in (1_000_000, 3):  # also when it can remember next to nothing
        ids, bounds = Encoder(tokenizer, most).encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert [g + [0] for g in got] == expected_ids(tokenizer, texts, 0)


def test_elias_fano_gives_back_every_value():
    rng = np.random.default_rng(1)
    for values in ([0], [0, 0, 0], [5], [0, 10**9], np.sort(rng.integers(0, 10**6, 1000)), np.arange(500), [*[7] * 200, 10**7]):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(np.array(values)).to_bytes())
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)
    with pytest.raises(IndexError):
        coded.select(len(values))
    spaced = np.arange(0, 512 * 1000, 512)
    assert len(token_files.EliasFano.encode(spaced).to_bytes()) < 2.5 * len(spaced)


def test_token_files_round_trip(spark, tokenizer, odd_texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in odd_texts], "doc_id bigint, text string, ids string").repartition(3)
    path = work_dir(spark, "test")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10]
    want = sorted(map(tuple, expected_ids(tokenizer, [t for _, t in odd_texts], 2)))
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    block = next(b.asDict() for b in spark.read.parquet(path).collect() if 7 in b.doc_ids)
    assert token_files.find_document(block, 7).tolist() == expected_ids(tokenizer, ["日本語 テキスト です"], 2)[0]
    assert token_files.find_document(block, 99) is None


def test_packing_cuts_into_powers_of_two(spark, tokenizer, odd_texts):
    docs = spark.createDataFrame(odd_texts, "doc_id bigint, text string").where("doc_id != 5")
    rows = packing.pack(docs, tokenizer, end_id=0, longest=64).orderBy("doc_id", "start").collect()
    texts = {i: t for i, t in odd_texts if i not in (None, 5)}
    for doc_id, ids in zip(texts, expected_ids(tokenizer, texts.values(), 0), strict=True):
        pieces = [r for r in rows if r.doc_id == doc_id]
        assert b"".join(r.ids for r in pieces) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert [r.length for r in pieces] == [64] * (len(ids) // 64) + [1 << b for b in range(5, -1, -1) if len(ids) % 64 >> b & 1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    by_sequence = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert by_sequence == sorted(by_sequence)
    with pytest.raises(ValueError):
        packing.pack(docs, tokenizer, 0, longest=1000)


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(none, tokenizer, 0).count() == 0
    path = work_dir(spark, "test")
    token_files.write_token_files(none, path, tokenizer, 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packed_buckets(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id bigint, text string")
    path = work_dir(spark, "test")
    packing.write_buckets(packing.pack(docs, tokenizer, 0), path)
    rows = spark.read.parquet(path).collect()
    assert {(r.bucket, len(r.ids) // 4) for r in rows} <= {(1 << i, 1 << i) for i in range(11)}
    assert all(zlib.crc32(r.ids) >= 0 for r in rows) and sum(r.length for r in rows) == 6
