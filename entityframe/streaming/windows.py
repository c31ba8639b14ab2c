"""Event-time windows over a stream of readings, with a bound on how late a reading may be.

Readings arrive stored file by stored file, in the order (load_no, path). As with
Spark's watermark at one file per micro-batch, a file's times count from the
second file after it on, and a reading is too late once its whole window lies
``lateness`` or more behind the latest of those times. What is dropped therefore
does not depend on how many files a micro-batch takes.

Every micro-batch writes its readings summed up by file and window, the sums
of those in time, and the latest times that the next one starts from. A
repeated micro-batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.convert import lookup, parse_type, typed
from entityframe.sources.lines import parse_lines
from entityframe.sources.store import stream_lines
from entityframe.streaming.kinds import drain, numbered

SUMS = "window_start timestamp, window_end timestamp, n bigint, n_temp bigint, sum_temp double"
PARTS = f"load_no bigint, path string, latest timestamp, {SUMS}"
LATEST = "load_no bigint, path string, latest timestamp"
FILE = ("load_no", "path")


def summed(lines: DataFrame, width: str) -> DataFrame:
    """Per file and window (PARTS): readings, temperatures and their sum, and the latest time."""
    value = lambda name, dtype: typed(lookup(F.col("properties"), name), parse_type(dtype))
    rows = parse_lines(lines).select(*FILE, value("at", "TIMESTAMP").alias("at"), value("temp", "DOUBLE").alias("temp"))
    temp = F.when(~F.isnan("temp") & (F.abs("temp") != F.lit(float("inf"))), F.col("temp"))
    per = rows.where(F.col("at").isNotNull()).groupBy(*FILE, F.window("at", width).alias("w")).agg(
        F.max("at").alias("latest"), F.count(F.lit(1)).alias("n"), F.count(temp).alias("n_temp"), F.sum(temp).alias("sum_temp")
    )
    return per.select(*FILE, "latest", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "n_temp", "sum_temp")


def latest_times(files: DataFrame, parts: DataFrame, before: DataFrame) -> DataFrame:
    """Per file, the latest time up to it, and that which counts for its own readings (``seen``).

    ``before`` holds the last two files of earlier micro-batches. One row per
    file is ordered here, never the readings.
    """
    new = files.join(parts.groupBy(*FILE).agg(F.max("latest").alias("latest")), [*FILE], "left")
    both = before.select(*FILE, "latest", F.lit(False).alias("new")).unionByName(new.withColumn("new", F.lit(True)))
    order = Window.orderBy("new", *FILE)
    return both.select(
        *FILE, "new", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("latest"),
        F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -2)).alias("seen"),
    )


def follow_windows(
    spark: SparkSession, store: str, kind: str, state: str, lateness: str, width: str, files_per_trigger: int | None = None
) -> None:
    """Take in what is new of ``kind`` at ``store`` since the last call with the same ``state`` folder."""

    def step(batch: DataFrame, number: int) -> None:
        folder = lambda name, n=number: f"{state}/{name}/batch={n}"
        # Not the session of the stream's definition: a micro-batch has its own.
        session = batch.sparkSession
        lines = numbered(batch)
        summed(lines, width).write.mode("overwrite").parquet(folder("parts"))
        parts = session.read.schema(PARTS).parquet(folder("parts"))
        before = session.read.schema(LATEST).parquet(folder("latest", number - 1)) if number else session.createDataFrame([], LATEST)
        files = latest_times(lines.select(*FILE).distinct(), parts, before)
        files.orderBy(F.desc("new"), *[F.desc(c) for c in FILE]).limit(2).drop("new", "seen").write.mode("overwrite").parquet(folder("latest"))
        # A watermark counts whole milliseconds and starts at 1970.
        start = F.timestamp_millis(F.lit(0))
        bound = F.greatest(start, F.timestamp_millis(F.unix_millis("seen")) - F.expr(f"INTERVAL {lateness}"))
        in_time = parts.join(files.where("new").select(*FILE, bound.alias("bound")), [*FILE]).where(F.col("window_end") > F.col("bound"))
        sums = in_time.groupBy("window_start", "window_end").agg(*[F.sum(c).alias(c) for c in ("n", "n_temp", "sum_temp")])
        sums.write.mode("overwrite").parquet(folder("windows"))

    drain(stream_lines(spark, store, kind, files_per_trigger), f"{state}/checkpoint", batch=step)


def read_windows(spark: SparkSession, state: str) -> DataFrame:
    """Every window so far: its readings, temperatures and mean temperature."""
    sums = spark.read.schema(SUMS).parquet(f"{state}/windows").groupBy("window_start", "window_end")
    out = sums.agg(*[F.sum(c).alias(c) for c in ("n", "n_temp", "sum_temp")])
    mean = F.when(F.col("n_temp") > 0, F.col("sum_temp") / F.col("n_temp"))
    return out.select("window_start", "window_end", "n", "n_temp", mean.alias("avg_temp"))
