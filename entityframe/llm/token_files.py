"""Token-id files: all documents' ids end to end, with compressed document boundaries.

A store is a folder of Parquet files whose rows are blocks, numbered by
(part, block), in ascending order of document id. A block holds

- ``doc_ids``: the ids of its documents, ascending (null first);
- ``ids``: their token ids end to end, little-endian unsigned, ``id_bytes`` each;
- ``boundaries``: the offsets at which documents start and end in ``ids``,
  as an Elias-Fano sequence (about 2 + log2(mean length) bits each);
- ``n_ids``: how many ids it holds.

Texts that are null or empty have only the end id. Rows that repeat a
document id are all kept, next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.llm.token_ids import encoder
from entityframe.llm.words import text_spans


class EliasFano:
    """A non-decreasing sequence of counts in near-minimal space, with access to any element.

    The low bits of each value are stored as they are; the high bits as
    gaps in unary. A directory of every 64th one bit bounds what
    ``select`` has to read.
    """

    EVERY = 64

    def __init__(self, n: int, width: int, low: bytes, high: bytes, directory: np.ndarray):
        self.n, self.width, self.low, self.high, self.directory = n, width, low, high, directory

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, width, pack(low), pack(bits), ones[:: cls.EVERY].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.width, len(self.low), len(self.high)], "<u4").tobytes()
        return head + self.low + self.high + self.directory.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, n_low, n_high = np.frombuffer(data, "<u4", 4).tolist()
        at = 16 + n_low
        return cls(n, width, data[16:at], data[at : at + n_high], np.frombuffer(data, "<u4", -1, at + n_high))

    def select(self, i: int) -> int:
        """Value ``i``, from the directory entry before it and the bits from there on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.directory[i // self.EVERY])
        left, at = i % self.EVERY, start // 8
        skip = start % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high[at : at + 64], np.uint8), bitorder="little")[skip:])
            if left < len(ones):
                one = at * 8 + skip + int(ones[left])
                break
            left, at, skip = left - len(ones), at + 64, 0
        first, last = i * self.width, (i + 1) * self.width
        bits = int.from_bytes(self.low[first // 8 : -(-last // 8)], "little") >> first % 8
        return (one - i << self.width) | bits & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.width]
        low = low.reshape(self.n, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.width) + low


_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()),
    ("id_bytes", pa.int32()), ("ids", pa.binary()), ("boundaries", pa.binary()),
])
_BLOCK_DDL = "part int, block int, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary, boundaries binary"


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document, and the new offsets."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write them as a store at ``path``.

    Documents are dealt out by ranges of doc_id, so each task sorts and
    encodes one range and writes it in blocks of about 4 MB of text.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for span in text_spans(batch, "text"):
                ids, bounds = with_end(*encoder(tokenizer).encode(span.column("text")), end_id)
                size = 2 if not len(ids) or ids.max() < 1 << 16 else 4
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": n, "doc_ids": span.column("doc_id").to_pylist(), "n_ids": len(ids), "id_bytes": size,
                    "ids": ids.astype(f"<u{size}").tobytes(), "boundaries": EliasFano.encode(bounds).to_bytes(),
                }], _BLOCK)
                n += 1

    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows.mapInArrow(blocks, _BLOCK_DDL).write.option("compression", "lz4").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, and ids (32-bit, binary)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano.from_bytes(row["boundaries"]).values()
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                at = pa.py_buffer((bounds * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, at, pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(path)
    return (
        blocks.join(_ids_before(blocks), ["part", "block"])
        .select("doc_ids", "boundaries", "ids", "id_bytes", "before")
        .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )


def _ids_before(blocks: DataFrame) -> DataFrame:
    """How many ids lie before each block: first over the parts (one row for each writing task), then within each."""
    from pyspark.sql import Window

    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(over_parts), F.lit(0)).alias("base"))
    sizes = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("inside"))
    return sizes.join(parts, "part").select("part", "block", (F.col("base") + F.col("inside")).alias("before"))


def find_document(block: dict, doc_id: int) -> np.ndarray | None:
    """The token ids of one document in a block row, read through two selects; None if it is not there."""
    try:
        i = block["doc_ids"].index(doc_id)
    except ValueError:
        return None
    bounds = EliasFano.from_bytes(bytes(block["boundaries"]))
    first, last = bounds.select(i), bounds.select(i + 1)
    return np.frombuffer(bytes(block["ids"]), f"<u{block['id_bytes']}", last - first, first * block["id_bytes"])
