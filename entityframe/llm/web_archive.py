"""A content-addressed archive of web pages in WARC form.

An archive is a folder with two Parquet tables:

- ``payloads``: each distinct payload once, under its SHA-256;
- ``headers``: for each record its exact header bytes, its id and the
  SHA-256 of its payload.

``records`` puts the original records together again by a join. Of pages
with equal payloads, the one with the largest id is the response; the
others are revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.llm.tables import stored

_LINE = "\r\n"


def _sha1_name(payload: Column) -> Column:
    """The SHA-1 of ``payload`` as WARC headers write it: 32 upper-case base32 digits."""

    @F.arrow_udf("string")
    def encoded(hex_digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(x)).decode() for x in hex_digests.to_pylist()])

    return encoded(F.sha1(payload))


def _header(captured_at: str) -> Column:
    """Header lines of a record, up to and with the empty line; control characters in an address are percent-encoded."""
    url = F.coalesce("url", F.lit(""))
    for code in (13, 10, 0):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("keeper").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record(F.col("keeper")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
        F.lit(_LINE),
    ]
    return F.concat_ws(_LINE, *lines).cast("binary")


def write_archive(pages: DataFrame, path: str, captured_at: str = "2024-03-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html); a null html is an empty payload.

    Only digests and ids are grouped; each distinct payload moves once, with
    the row that keeps it. Rows that repeat a page id and payload are all
    records of their own: of those that share the largest id, each is a response.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = stored(
        pages.select("page_id", "url", F.sha2("payload", 256).alias("sha256"), _sha1_name(F.col("payload")).alias("sha1"), F.octet_length("payload").cast("bigint").alias("n_bytes")),
        "page-digests",
    )
    keepers = digests.groupBy("sha256").agg(F.max("page_id").alias("keeper"))
    rows = keepers.select(F.col("sha256").alias("address"), "keeper")
    kept = pages.withColumn("sha256", F.sha2("payload", 256)).join(
        rows, (F.col("sha256") == F.col("address")) & F.col("page_id").eqNullSafe(F.col("keeper")), "left_semi"
    )
    kept = kept.select("sha256", "payload")
    # Only rows that repeat both page id and payload can leave a payload twice.
    if not digests.groupBy("page_id", "sha256").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["sha256"])
    kept.write.parquet(f"{path}/payloads")
    linked = digests.join(keepers, "sha256").withColumn("keeper", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")))
    linked.select("page_id", "sha256", _header(captured_at).alias("header")).write.parquet(f"{path}/headers")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Each stored payload with its length and SHA-1; fails on one that does not match its address."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [memoryview(x.as_buffer()) for x in batch.column("payload")]
            for address, payload in zip(batch.column("sha256").to_pylist(), payloads, strict=True):
                if hashlib.sha256(payload).hexdigest() != address:
                    raise ValueError(f"payload {address} is damaged")
            sha1 = [base64.b32encode(hashlib.sha1(x).digest()).decode() for x in payloads]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sha256"), batch.column("payload"), pa.array(map(len, payloads), pa.int64()), pa.array(sha1, pa.string())],
                ["sha256", "payload", "payload_bytes", "payload_digest"],
            )

    stored_payloads = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    return stored_payloads.mapInArrow(checked, "sha256 string, payload binary, payload_bytes bigint, payload_digest string")


def header_field(name: str) -> Column:
    """The value of a header line, or null."""
    text = F.col("header").cast("string")
    return F.nullif(F.regexp_extract(text, f"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: page_id, record_type, refers_to (a page id), the payload's address, and the header."""
    return spark.read.parquet(f"{path}/headers").select(
        "page_id", header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1).cast("bigint").alias("refers_to"),
        header_field("WARC-Payload-Digest").alias("named_digest"), "sha256", "header",
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every record with the length and SHA-1 of its full payload, without the payload itself."""
    payloads = read_payloads(spark, path).select("sha256", "payload_bytes", "payload_digest")
    return read_headers(spark, path).join(payloads, "sha256")


def records(spark: SparkSession, path: str) -> DataFrame:
    """The original records, byte for byte: header, content (none for a revisit) and two line ends; with the full payload."""
    payloads = read_payloads(spark, path).select("sha256", "payload")
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    joined = read_headers(spark, path).join(payloads, "sha256")
    return joined.select("page_id", F.concat("header", content, F.lit((_LINE * 2).encode())).alias("record"), "payload")
