"""Helpers shared by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F


def lines_frame(spark, docs: list[str], kind: str, load_no: int = 1):
    """A lines frame for hand-written documents of one kind, as if stored in one file."""
    rows = [(f"store/{kind}/{load_no:020d}/part-00000.jsonl", load_no, i + 1, d) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "path string, load_no bigint, line_no bigint, value string")
    return df.withColumn("loaded_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))
