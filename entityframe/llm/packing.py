"""Packing documents into training sequences that never cross a document.

Each document's token ids are cut into pieces whose lengths are powers of
two: as many of the greatest length as fit, then one piece for each one bit
of what is left, longest first. Every piece is a sequence of its own, so
nothing is padded, and batches are drawn from sequences of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from entityframe.llm.token_files import with_end
from entityframe.llm.token_ids import encoder
from entityframe.llm.words import text_spans

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def binary_pieces(n_tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document its number of pieces; and all pieces' lengths, in order."""
    top = longest.bit_length() - 1
    sizes = 1 << np.arange(top, -1, -1)
    counts = (n_tokens[:, None] >> np.arange(top, -1, -1)) & 1
    counts[:, 0] = n_tokens >> top
    return counts.sum(1), np.repeat(np.tile(sizes, len(n_tokens)), counts.ravel())


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text), one row each, with their ids (little-endian unsigned 32-bit).

    ``sequence_id`` has the piece's length in its high bits, then the task
    and a number within it: sorted by it, equal lengths lie together. A
    null or empty text has the end id alone, a sequence of length 1. Rows
    that repeat a document are packed again. ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for span in text_spans(batch, "text"):
                ids, bounds = with_end(*encoder(tokenizer).encode(span.column("text")), end_id)
                n = np.diff(bounds)
                count, length = binary_pieces(n, longest)
                ends = np.cumsum(length)
                starts = ends - length
                number = done + np.arange(len(length))
                done += len(length)
                level = np.log2(length).astype(np.int64)
                at = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                doc = np.repeat(np.arange(len(n)), count)
                yield pa.RecordBatch.from_arrays(
                    [span.column("doc_id").take(pa.array(doc)), pa.array(starts - bounds[doc]), pa.array(length), pa.array(n[doc]),
                     pa.array((level << 57) | (part << 34) | number), pa.array(np.zeros(len(length), np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(length), [None, at, pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pieces, PIECES)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder for each sequence length, to draw batches from."""
    pieces.withColumn("bucket", pieces["length"]).write.partitionBy("bucket").parquet(path)
