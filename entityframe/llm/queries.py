"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    packing,
    piece_ids,
    quality,
    ranked_search,
    shingle_join,
    token_files,
    web_archive,
    whitening,
)
from entityframe.llm.tables import read_table
from entityframe.llm.token_ids import tokenizer_file
from entityframe.session import work_dir

LEAST_QUALITY = 0.3


def fold(folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; learned from the three folds of four that are not held out."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", fold(4) == 2)
    dictionaries = language_id.learn(docs.where(~F.col("held_out")).select("lang", "text"))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and return where each lies and a checksum of its ids."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.deduplicate(spark, f"{tables.rstrip('/')}/documents.parquet")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read the archive back: each record's type, payload length and digest."""
    path = work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, tables, "pages"), path)
    return web_archive.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut into sequences of powers of two up to 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer_file(), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_model(spark: SparkSession, tables: str) -> quality.Classifier:
    """Learned from the labels of the four folds of five that are not held out."""
    labels = read_table(spark, tables, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.learn(read_table(spark, tables, "documents"), labels)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it passes."""
    docs = read_table(spark, tables, "documents")
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_model(spark, tables).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how many of its words differ."""
    return decontaminate.find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document under a hidden Markov model and under word counts, learned from six folds of seven."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", (fold(7) != 2).alias("train"))
    scores, model = language_model.fit_and_score(docs)
    return scores.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return shingle_join.near_duplicates(read_table(spark, tables, "documents"))


def repeated_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of a document that says what an earlier line said."""
    return line_dedup.repeated_lines(read_table(spark, tables, "documents"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again: how many ids, and digests of ids and text."""
    found = piece_ids.encode_and_decode(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings as their 32 strongest components, uncorrelated and of variance one."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))
