"""A keyed table that micro-batches merge into.

The table is split into ``buckets`` by a hash of the key. Each merge writes
a new version of only the buckets its rows touch:
``<target>/merge_version=<batch>/merge_bucket=<b>/``. A bucket's current state is its newest
version folder, so a merge reads and rewrites a share of the table that
grows with the keys it touches, not with the table. Within a key the row
with the greatest (``keep="last"``) or least (``keep="first"``) ``order``
wins; both rules are order-insensitive, so replayed or out-of-order
micro-batches leave the same result.

A replayed micro-batch appends to its own version folder again; readers
keep one row per key, so a repeated attempt changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.sources.store import path_exists

VERSION_DIGITS = 20
VERSION_COLUMN = "merge_version"
BUCKET_COLUMN = "merge_bucket"
_VERSION = re.compile(r"/merge_version=(\d+)/merge_bucket=(\d+)/?$")


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str) -> DataFrame:
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    cols = [F.col(c).asc() if keep == "first" else F.col(c).desc() for c in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def bucket_versions(spark: SparkSession, target: str, before: int | None = None) -> dict[int, str]:
    """Newest version folder of each bucket (only versions older than ``before`` if given).

    Lists folder names only: buckets times merges entries, no data.
    """
    if not path_exists(spark, target):
        return {}
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{VERSION_COLUMN}=*/{BUCKET_COLUMN}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest: dict[int, tuple[int, str]] = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath().toString()
        m = _VERSION.search(path)
        if not m:
            continue
        version, bucket = int(m.group(1)), int(m.group(2))
        if before is not None and version >= before:
            continue
        if bucket not in newest or version > newest[bucket][0]:
            newest[bucket] = (version, path)
    return {b: p for b, (_, p) in newest.items()}


def _read_buckets(spark: SparkSession, target: str, paths: Sequence[str]) -> DataFrame:
    df = spark.read.option("basePath", target).parquet(*paths)
    return df.drop(VERSION_COLUMN)


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    target: str,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str = "last",
    buckets: int = 64,
) -> None:
    """Merge one micro-batch into the keyed table at ``target``."""
    spark = batch.sparkSession
    incoming = _ranked(batch, keys, order, keep).withColumn(BUCKET_COLUMN, bucket_of(keys, buckets))
    incoming = incoming.persist()
    try:
        touched = [r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            return
        current = bucket_versions(spark, target, before=batch_id)
        paths = [current[b] for b in touched if b in current]
        merged = incoming
        if paths:
            merged = incoming.unionByName(_read_buckets(spark, target, paths).select(*incoming.columns))
            merged = _ranked(merged, keys, order, keep)
        out = f"{target.rstrip('/')}/{VERSION_COLUMN}={batch_id:0{VERSION_DIGITS}d}"
        # One file for each bucket: without this, every task would write to all of them.
        merged = merged.repartition(BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN)
        merged.write.mode("append").partitionBy(BUCKET_COLUMN).parquet(out)
    finally:
        incoming.unpersist()


def read_merged(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[str], keep: str = "last") -> DataFrame:
    """The current table: the newest version of every bucket, one row per key."""
    paths = list(bucket_versions(spark, target).values())
    if not paths:
        raise FileNotFoundError(f"no merged table at {target}")
    return _ranked(_read_buckets(spark, target, paths), keys, order, keep).drop(BUCKET_COLUMN)


def merge_sink(target: str, keys: Sequence[str], order: Sequence[str], keep: str = "last", buckets: int = 64):
    """A ``foreachBatch`` function merging every micro-batch into ``target``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, target, keys, order, keep, buckets)

    return sink
