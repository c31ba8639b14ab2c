"""Following a yes-or-no status per device through a stream of readings.

Every micro-batch compares its readings with each device's last known status
and writes three small tables: the readings it used, the changes it found and
every device's status after it. The next micro-batch, also one after a
restart, starts from those. A repeated micro-batch replaces what it wrote.

The order of arrival is (load_no, path, line_no). It is followed file by file:
each file is compared on its own, then joined to the file before by its last
status, so a device with very many readings is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.convert import parse_type, typed
from entityframe.functions.tags import tag_of
from entityframe.sources.lines import parse_lines, with_key_columns
from entityframe.sources.store import stream_lines
from entityframe.streaming.kinds import drain, numbered

READINGS = "device string, reading_id bigint, ok boolean, at timestamp, load_no bigint, path string, line_no bigint"
DEVICES = "device string, ok boolean, load_no bigint, path string"
FILE = ("device", "load_no", "path")


def readings(lines: DataFrame) -> DataFrame:
    """Of a numbered lines frame, the readings (id) of named devices that say whether they went well, each key's first."""
    rows = with_key_columns(parse_lines(lines).where(F.col("reason").isNull()).drop("reason"))
    value = lambda name: F.try_element_at("properties", F.lit(name))
    own = (F.col("depth") == 2) & (F.col("parent_kind") == "device") & F.col("parent_name").isNotNull()
    rows = rows.where(own & F.col("key_id").isNotNull() & (tag_of(value("ok")) == "booleanValue"))
    first = F.min(F.struct(
        "load_no", "path", "line_no",
        typed(value("ok"), parse_type("BOOLEAN")).alias("ok"), typed(value("at"), parse_type("TIMESTAMP")).alias("at"),
    ))
    rows = rows.groupBy(F.col("parent_name").alias("device"), F.col("key_id").alias("reading_id")).agg(first.alias("f"))
    return rows.select("device", "reading_id", "f.ok", "f.at", "f.load_no", "f.path", "f.line_no")


def _last_by_file(rows: DataFrame, before: DataFrame) -> DataFrame:
    """For each device and file of ``rows`` its last status, and the one before the file (working, if none is known)."""
    files = rows.groupBy(*FILE).agg(F.max_by("ok", "line_no").alias("last"))
    known = before.select("device", F.col("ok").alias("_ok"), F.struct("load_no", "path").alias("_at"))
    files = files.join(known, "device", "left")
    late = F.raise_error(F.lit("a file arrived after a later one was read")).cast("boolean")
    in_order = F.when(F.struct("load_no", "path") <= F.col("_at"), late).otherwise(F.col("_ok"))
    earlier = F.lag("last").over(Window.partitionBy("device").orderBy("load_no", "path"))
    return files.select(*FILE, "last", F.coalesce(earlier, in_order, F.lit(True)).alias("start"))


def changes(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The ``rows`` (READINGS) whose status differs from the device's just before, ``before`` (DEVICES) being the start."""
    in_file = F.lag("ok").over(Window.partitionBy(*FILE).orderBy("line_no"))
    rows = rows.withColumn("_before", in_file).join(_last_by_file(rows, before), [*FILE])
    return rows.where(F.col("ok") != F.coalesce("_before", "start")).select("device", "reading_id", "ok", "at", "load_no")


def devices_after(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Every device's status (DEVICES) after ``rows``."""
    at = F.struct("load_no", "path", "line_no")
    new = rows.select("device", "ok", "load_no", "path", at.alias("_at"))
    old = before.select("device", "ok", "load_no", "path", F.struct("load_no", "path", F.lit(0).cast("bigint").alias("line_no")).alias("_at"))
    last = new.unionByName(old).groupBy("device").agg(F.max_by(F.struct("ok", "load_no", "path"), "_at").alias("s"))
    return last.select("device", "s.ok", "s.load_no", "s.path")


def follow_status(
    spark: SparkSession, store: str, kind: str, state: str, files_per_trigger: int | None = None
) -> None:
    """Take in what is new of ``kind`` at ``store`` since the last call with the same ``state`` folder."""

    def step(batch: DataFrame, number: int) -> None:
        folder = lambda name: f"{state}/{name}/batch={number}"
        # Not the session of the stream's definition: a micro-batch has its own.
        read = batch.sparkSession.read
        new = readings(numbered(batch))
        before = batch.sparkSession.createDataFrame([], DEVICES)
        if number:
            used = read.schema(f"{READINGS}, batch bigint").parquet(f"{state}/used").where(F.col("batch") < number)
            new = new.join(used.select("device", "reading_id"), ["device", "reading_id"], "left_anti")
            before = read.schema(DEVICES).parquet(f"{state}/devices/batch={number - 1}")
        new.write.mode("overwrite").parquet(folder("used"))
        new = read.schema(READINGS).parquet(folder("used"))
        changes(new, before).write.mode("overwrite").parquet(folder("changes"))
        devices_after(new, before).write.mode("overwrite").parquet(folder("devices"))

    drain(stream_lines(spark, store, kind, files_per_trigger), f"{state}/checkpoint", batch=step)


def read_changes(spark: SparkSession, state: str) -> DataFrame:
    """All changes found so far."""
    schema = "device string, reading_id bigint, ok boolean, at timestamp, load_no bigint"
    return spark.read.schema(schema).parquet(f"{state}/changes").drop("batch")
