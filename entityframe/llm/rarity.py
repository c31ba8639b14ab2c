"""How frequent the word shingles of a corpus are, counted in a fixed number of buckets.

Set-similarity joins order shingles from rare to frequent. Any order that all
sets share gives right results, so buckets do; a good one gives few candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.llm.words import text_spans


def _bucket(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """The first bits of each hash; ``buckets`` is a power of two."""
    return (shingles >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def shingle_counts(docs: DataFrame, shingles: Callable[[pa.Array], np.ndarray], buckets: int = 1 << 20) -> np.ndarray:
    """How many of the ``shingles`` of all texts of ``docs`` (text) are in each bucket, up to 65,535 times a common divisor."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for span in text_spans(batch, "text"):
                total += np.bincount(_bucket(shingles(span.column("text")), buckets), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return (out // (out.max(initial=0) // 65_536 + 1)).astype(np.uint16)


def ranks(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Numbers that stand for ``shingles`` and ascend from rare to frequent ones."""
    return (counts[_bucket(shingles, len(counts))].astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
