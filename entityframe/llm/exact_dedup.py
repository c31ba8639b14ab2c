"""Exact deduplication as a stream with keyed state.

Documents stream through one aggregation keyed by the SHA-256 of their
normalised text. Its state has no expiry and lies in RocksDB on the
executors' disks, with its log in the checkpoint folder; for each digest it
keeps the smallest document id, that row's locator (file and row number) and
a count, never the text. Documents that hit an existing digest are then
compared, byte for byte, with the row that the locator names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.session import work_dir

# State on disk, with logs that take only the space they need: a state store has many small parts.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _located(rows: DataFrame) -> DataFrame:
    """doc_id, text (normalised), its digest, and where the row lies."""
    return rows.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"),
    ).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))


def update_state(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> None:
    """Stream the Parquet files at ``source`` that are new since the last call into the keyed state at ``state``.

    Each micro-batch writes the digests that it changed to a folder of its
    own, so one that is repeated after a failure overwrites itself.
    """
    schema = spark.read.parquet(source).schema
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    # A pattern lets a single file stand where a folder of files may; this one matches that name only.
    *start, end = source.rstrip("/")
    rows = spark.readStream.schema(schema).options(**options).parquet(f"{''.join(start)}[{end}]")
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "at"))
    groups = _located(rows).groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True).foreachBatch(write).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """For each digest the latest state: digest, first (doc_id and at), n."""
    changes = spark.read.parquet(f"{state}/changes")
    return changes.groupBy("digest").agg(F.max_by(F.struct("first", "n"), "batch").alias("s")).select("digest", "s.first", "s.n")


def copies(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Every row of ``source`` with the row that stays for its text.

    Returns doc_id, keep_id (smallest id with an equal text; a null id comes
    before all others), group_size, kept and text_sha256. Of rows that repeat
    both text and smallest id, the first in file order is kept. Fails if two
    different texts ever share a digest.
    """
    rows = _located(spark.read.parquet(source))
    found = rows.join(read_state(spark, state), "digest")
    originals = found.where((F.col("n") > 1) & (F.col("at") == F.col("first.at"))).select("digest", F.col("text").alias("original"))
    hits = found.where((F.col("n") > 1) & (F.col("at") != F.col("first.at")))
    same = F.when(F.col("text") == F.col("original"), False).otherwise(F.raise_error(F.lit("two different texts share a SHA-256")).cast("boolean"))
    out = lambda df, kept: df.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
    return out(found.where(F.col("at") == F.col("first.at")), F.lit(True)).unionByName(out(hits.join(originals, "digest"), same))


def deduplicate(spark: SparkSession, source: str) -> DataFrame:
    """``copies`` of all rows at ``source``, with a new state in the shared checkpoint folder."""
    state = work_dir(spark, "exact-dedup")
    update_state(spark, source, state)
    return copies(spark, source, state)
