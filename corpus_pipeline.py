"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the documents that the one before it kept (doc_id, text, lang,
source, n_chars) and returns them in the same columns; the last returns packed
token sequences. ``run`` writes each stage's result as Parquet and reads it
back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.llm import decontaminate, line_dedup, packing, queries, shingle_join
from entityframe.llm.tables import read_table, stored
from entityframe.llm.token_ids import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(queries.quality_model(spark, sf_dir).score(F.col("text")) >= queries.LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line of any document already says, and documents of which nothing is left."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    kept = shingle_join.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    # Ids may be null or repeat, so the hash of its text stands for a document.
    found = decontaminate.find_passages(docs.select(F.xxhash64("text").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("found")).distinct(), F.xxhash64("text") == F.col("found"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens, none across documents."""
    return packing.pack(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
