"""SentencePiece ids against the library, on made-up odd texts."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from entityframe.llm.piece_ids import PieceEncoder, encode_and_decode


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model, odd_texts):
    rng = random.Random(8)
    parts = ["the", " ", "  ", " " * 9, "ing", "Über", "é", "▁", "\n", "\t", "0", "12.5", "日本", "😀", "\x00", "a", "e", "er", "tion", ",", "<s>", "<0x41>", "ſ"]
    texts = [t for _, t in odd_texts] + [" " * k for k in range(40)] + ["a" * 5000, "abc" * 3000, "日本語" * 2000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices("aehinorst ", k=rng.randrange(60))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    for most in (500_000, 3):  # also when it can remember next to nothing
        ids, bounds = PieceEncoder(model, most).encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert [t for t, g, e in zip(texts, got, expected, strict=True) if g != e] == []


def test_texts_come_back(spark, model, odd_texts):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in odd_texts], "doc_id bigint, text string, ids array<int>")
    rows = encode_and_decode(docs, model).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == sorted((i or 0, t or "") for i, t in odd_texts)
    assert all((len(r.ids) == 0) == (r.decoded == "") for r in rows)
    assert encode_and_decode(docs.limit(0), model).count() == 0
