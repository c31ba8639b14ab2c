"""Removing lines that an earlier line, of any document, already says.

A line's tokens are its distinct runs of five words (a shorter line: all its
words as one). Lines are alike when the Jaccard similarity of their tokens is
at least three quarters. Of two alike lines the later one, by document id and
line number, is removed, whether or not the earlier one stays itself.

An exact set-similarity join finds them: tokens are ordered from rare to
frequent, so alike lines share one of their first few tokens; lines with the
same tokens are joined as one. Sizes and positions rule out many candidates, and
short bit marks of the sets most others, before any text is fetched to compare
their tokens. Arrow batches are hashed with numpy; joins
and grouping are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityframe.llm.rarity import ranks, shingle_counts
from entityframe.llm.tables import stored
from entityframe.llm.words import mix, shingle_hashes, similar, text_spans, word_hashes

TOKEN_WORDS, PERCENT = 5, 75
_BUCKETS = 1 << 17


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of all lines of ``texts``, the tokens' bounds by line, and the text that each line is from."""
    lines = pc.split_pattern(texts, "\n")
    return *shingle_hashes(*word_hashes(lines.flatten()), TOKEN_WORDS), pc.list_parent_indices(lines).to_numpy()


def _marks(tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Of each set of tokens (from one start to the next) 64 bits: those that an odd number of its tokens fall on.

    A token that two sets share changes both alike, so their marks differ in at
    most as many bits as there are tokens in only one of them.
    """
    bits = np.uint64(1) << (tokens & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, start) if len(start) else bits


def _line_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each line that has words: its place, number of distinct tokens, a hash and the marks of them all, and the first of them.

    Of equal sets in a batch only one comes with its first tokens, so that a
    very common line does not burden the joins.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch, "text"):
                tokens, bounds, text = _tokens(span.column("text"))
                line = np.repeat(np.arange(len(text)), np.diff(bounds))
                rank = ranks(tokens, counts)
                order = np.lexsort((tokens, rank, line))
                tokens, rank = tokens[order], rank[order]
                new = np.ones(len(line), bool)
                new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
                tokens, rank, line = tokens[new], rank[new], line[new]
                filled, start, n = np.unique(line, return_index=True, return_counts=True)
                first = n - -(-PERCENT * n // 100) + 1
                name = mix(np.add.reduceat(mix(tokens), start)) if len(start) else tokens
                once = np.zeros(len(name), bool)
                once[np.unique(name, return_index=True)[1]] = True
                first *= once
                in_first = np.arange(len(line)) - np.repeat(start, n) < np.repeat(first, n)
                columns = {
                    "doc_id": span.column("doc_id").take(pa.array(text[filled])),
                    "line_no": pa.array(filled - np.searchsorted(text, text[filled]), pa.int32()),
                    "n": pa.array(n, pa.int32()),
                    "first": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(first)), pa.int32()), pa.array(rank[in_first].view(np.int64))),
                    "id": pa.array(name.view(np.int64)),
                    "marks": pa.array(_marks(tokens, start).view(np.int64)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(sets, "doc_id bigint, line_no int, n int, first array<bigint>, id bigint, marks bigint")


def _alike(size: Column, other: Column, shared: Column) -> Column:
    return shared * (100 + PERCENT) >= (size + other) * PERCENT


def _candidates(rows: DataFrame) -> DataFrame:
    """Of rows with a line x and an earlier line y at the same token, the pairs that sizes, positions and marks allow."""
    n_x, n_y = F.col("x.n"), F.col("y.n")
    at = lambda r: F.struct(F.col(f"{r}.doc_id").alias("doc_id"), F.col(f"{r}.line_no").alias("line_no")).alias(r)
    possible = _alike(n_x, n_y, F.least(n_x - F.col("x.at"), n_y - F.col("y.at")))
    apart = F.bit_count(F.col("x.marks").bitwiseXOR(F.col("y.marks")))
    possible &= apart * (100 + PERCENT) <= (n_x + n_y) * (100 - PERCENT)
    return stored(rows.where(possible).select(at("x"), at("y")).distinct(), "candidate-lines")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The x of each pair whose lines are alike."""
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("at")).groupBy("at.doc_id").agg(F.collect_set("at.line_no").alias("line_nos"))
    # Stored, so that Spark sees how short this list is before it decides whether to shuffle all texts.
    wanted = stored(wanted, "wanted-lines")
    split = F.split("text", "\n")
    lines = docs.join(wanted, "doc_id").select("doc_id", "line_nos", split.alias("lines"))
    line = lambda i: F.struct(i.alias("line_no"), F.get("lines", i).alias("line"))
    lines = stored(lines.select("doc_id", F.inline(F.transform("line_nos", line))), "compared-lines")
    texts = lambda r: lines.select(F.struct("doc_id", "line_no").alias(r), F.col("line").alias(f"line_{r}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch, "line_x"):
                alike = similar(span.column("line_x"), span.column("line_y"), TOKEN_WORDS, PERCENT)
                yield span.select(["doc_id", "line_no"]).filter(alike)

    both = pairs.join(texts("x"), "x").join(texts("y"), "y").select("x.doc_id", "x.line_no", "line_x", "line_y")
    return both.mapInArrow(compare, "doc_id bigint, line_no int").distinct().select(F.struct("doc_id", "line_no").alias("x"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line_no of every line of ``docs`` (doc_id, text) that an earlier line is like.

    Blank lines, null texts and null ids are left alone. Rows that repeat a
    document id and have the same line at the same number count as one line.
    Only the counts of a fixed number of buckets reach the driver. Sets of
    tokens are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    sets = stored(_line_sets(docs, shingle_counts(docs, lambda texts: _tokens(texts)[0], _BUCKETS)), "line-sets")
    at = F.struct("doc_id", "line_no")
    firsts = sets.groupBy("id").agg(F.min(at).alias("place"), F.max(at).alias("last"), F.min("n").alias("n"), F.min("marks").alias("marks"))
    firsts = stored(firsts, "distinct-lines")
    by_token = Window.partitionBy("token")
    tokens = sets.select("id", F.posexplode("first").alias("at", "token"))
    several = tokens.withColumn("least", F.min("id").over(by_token)).withColumn("most", F.max("id").over(by_token)).where("least < most")
    row = F.struct("place.doc_id", "place.line_no", "n", "at", "marks")
    shared = several.select("token", "id", "at").distinct().join(firsts, "id").select("token", row.alias("x"))
    shared = shared.withColumn("y", F.min("x").over(by_token)).withColumn("lines", F.count("*").over(by_token))
    shared = stored(shared, "shared-tokens")

    same_place = (F.col("x.doc_id") == F.col("y.doc_id")) & (F.col("x.line_no") == F.col("y.line_no"))
    found = stored(_verified(_candidates(shared.where(~same_place)), docs), "repeated-lines")
    done = found.select(F.col("x.doc_id").alias("doc_id"), F.col("x.line_no").alias("line_no"))
    # Where only two lines share a token, they have been compared.
    shared = shared.where("lines > 2")
    rest = shared.select("token", "x", "x.doc_id", "x.line_no").join(done, ["doc_id", "line_no"], "left_anti").select("token", "x")
    earlier = shared.select("token", F.col("x").alias("y"), F.col("y").alias("seen"))
    later = rest.join(earlier, "token").where((F.col("y") < F.col("x")) & (F.col("y") != F.col("seen")))
    later = _candidates(later)
    if not later.isEmpty():
        found = found.unionAll(_verified(later, docs))

    repeated = stored(firsts.where("place < last").select("id", "place"), "copied-lines")
    copies = sets.select("doc_id", "line_no", "id").join(repeated, "id").where(at != F.col("place"))
    return copies.select("doc_id", "line_no").unionAll(found.select("x.doc_id", "x.line_no")).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines; a document whose every word is repeated is dropped."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    changed = docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    return changed.where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)
