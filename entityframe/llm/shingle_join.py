"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent. Two sets as similar as asked for
must share one of their first few shingles, so only those are joined.

1. Documents with the same set are one node; nodes with the same size and the
   same first shingles are one group, which is joined once.
2. Shingles that the same groups hold find the same pairs, so they are joined
   as one.
3. At each shingle every group is first compared with the one in which the
   shingle comes earliest. Edited copies have rare shingles of their own before
   it, their common original has not, so this links most of what belongs
   together, in numbers that grow with the documents, not with the square of a
   group of copies.
4. Then all pairs that share a shingle or a group and are not yet connected are
   compared, so no link between components is missed.

Candidate pairs pass a length, a position and a bit-set filter (none loses a
pair) before their texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityframe.llm.components import connected
from entityframe.llm.rarity import ranks, shingle_counts
from entityframe.llm.tables import stored
from entityframe.llm.words import shingle_sets, similar, text_spans

SHINGLE_WORDS, PERCENT = 5, 75
_BITS = 1024


def prefix_size(n: int) -> int:
    """How many first shingles of a set of ``n`` must hold one that any similar set shares."""
    return n - -(-PERCENT * n // 100) + 1


_NODES = "doc_id bigint, n bigint, node bigint, group bigint, bits array<bigint>"


def _nodes(docs: DataFrame, counts: np.ndarray, prefixes: bool) -> DataFrame:
    """Each document's set size, node, group and bit set; or else (``prefixes``) the group, size and first shingles."""
    name = lambda x: int.from_bytes(hashlib.blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch, "text"):
                rows = []
                for found in shingle_sets(span.column("text"), SHINGLE_WORDS):
                    order = np.sort(ranks(found, counts))
                    first = order[: prefix_size(len(found))] if len(found) else order
                    group = name(np.append(first, np.uint64(len(found))))
                    if prefixes:
                        rows.append((len(found), group, first.view(np.int64)))
                    else:
                        odd = np.packbits(np.bincount((found & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1)
                        rows.append((len(found), name(found), group, odd.view(np.int64)))
                columns = list(zip(*rows, strict=True))
                n, *ids = [pa.array(c, pa.int64()) for c in columns[:-1]]
                last = pa.array(columns[-1], pa.list_(pa.int64()))
                if prefixes:
                    yield pa.RecordBatch.from_arrays([n, *ids, last], ["n", "group", "first"])
                else:
                    yield pa.RecordBatch.from_arrays([span.column("doc_id"), n, *ids, last], ["doc_id", "n", "node", "group", "bits"])

    return docs.mapInArrow(nodes, "n bigint, group bigint, first array<bigint>" if prefixes else _NODES)


def _may_link(a: str, b: str) -> Column:
    """Whether two rows with the same shingle can be similar, by their sizes and by what follows that shingle."""
    n_a, n_b, at_a, at_b = (F.col(f"{side}.{c}") for c in ("n", "at") for side in (a, b))
    sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT
    return sizes & (F.least(n_a - at_a, n_b - at_b) * (100 + PERCENT) >= (n_a + n_b) * PERCENT)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Of ``pairs`` of nodes (a, b) those whose texts are as similar as asked for."""
    info = nodes.select("node", "n", "bits", "keeper")
    side = lambda x: info.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "bits", "keeper")))
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    near = pairs.where("a != b").distinct().join(side("a"), "a").join(side("b"), "b")
    near = near.where(differing * (100 + PERCENT) <= (F.col("n_a") + F.col("n_b")) * (100 - PERCENT))
    near = stored(near.select("a", "b", "keeper_a", "keeper_b"), "near-pairs")
    if near.isEmpty():
        return near.select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch, "text_a"):
                alike = similar(span.column("text_a"), span.column("text_b"), SHINGLE_WORDS, PERCENT)
                yield span.select(["a", "b"]).filter(alike)

    texts = lambda x: docs.select(F.col("doc_id").alias(f"keeper_{x}"), F.col("text").alias(f"text_{x}"))
    return near.join(texts("a"), "keeper_a").join(texts("b"), "keeper_b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _first_pairs(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each group with the most typical one at each of its shingles, and each node with the first of its group."""
    firsts = nodes.groupBy("group").agg(F.min("node").alias("node"))
    least = shared.groupBy("token").agg(F.min(F.struct("at", "n", "group")).alias("least"))
    rows = shared.alias("r").join(least, "token").select(F.struct("n", "at").alias("x"), "least", "group")
    groups = rows.where(_may_link("x", "least") & (F.col("group") != F.col("least.group"))).select("group", F.col("least.group").alias("other")).distinct()
    across = groups.join(firsts.withColumnRenamed("node", "a"), "group").join(firsts.select(F.col("group").alias("other"), F.col("node").alias("b")), "other")
    inside = nodes.join(firsts.withColumnRenamed("node", "b"), "group").select(F.col("node").alias("a"), "b")
    return across.select("a", "b").unionAll(inside)


def _other_pairs(shared: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs that share a shingle, can be similar and lie in different components."""
    labelled = nodes.select("node", "group").join(labels, "node", "left").select("group", "node", F.coalesce("component", "node").alias("part"))
    groups = labelled.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = shared.join(groups, "group").groupBy("token").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("token")
    rows = stored(shared.join(mixed, "token").join(labelled, "group").select("token", "part", "node", "n", "at"), "open-shingles")
    parts = rows.groupBy("token", "part").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("at")).alias("after"))
    meets = (F.col("x.part") < F.col("y.part")) & (F.col("x.high") * 100 >= F.col("y.low") * PERCENT) & (F.col("y.high") * 100 >= F.col("x.low") * PERCENT)
    meets &= F.least("x.after", "y.after") * (100 + PERCENT) >= (F.col("x.low") + F.col("y.low")) * PERCENT
    met = parts.alias("x").join(parts.alias("y"), F.expr("x.token = y.token") & meets).select("x.token", F.col("x.part").alias("part"), F.col("y.part").alias("other"), "y.low", "y.high", "y.after")
    fits = (F.col("n") * 100 >= F.col("low") * PERCENT) & (F.col("high") * 100 >= F.col("n") * PERCENT)
    fits &= F.least(F.col("n") - F.col("at"), "after") * (100 + PERCENT) >= (F.col("n") + F.col("low")) * PERCENT
    one = met.join(rows, ["token", "part"]).where(fits).select("token", "other", F.struct("node", "n", "at").alias("x"))
    two = rows.select("token", F.col("part").alias("other"), F.struct("node", "n", "at").alias("y"))
    return one.join(two, ["token", "other"]).where(_may_link("x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with its set size and the smallest id it is linked with, directly or not.

    Returns doc_id, n_shingles and component_id. A null or blank text has no
    shingles and stands alone; one of fewer than five words is one shingle.
    Rows that repeat a document are each in the result; a null id is linked
    like others but never names a component that has another id. Sets are
    told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = shingle_counts(docs, lambda texts: np.concatenate(list(shingle_sets(texts, SHINGLE_WORDS))))
    members = stored(_nodes(docs, counts, prefixes=False), "shingle-sets")
    filled = members.where("n > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("doc_id").alias("keeper"), *(F.first(c).alias(c) for c in ("n", "group", "bits"))), "shingle-nodes")
    tokens = _nodes(docs, counts, prefixes=True).where("n > 0").dropDuplicates(["group"]).select("n", "group", F.posexplode("first").alias("at", "token"))
    at_token = Window.partitionBy("token")
    held = tokens.select("n", "group", "at", F.count("*").over(at_token).alias("groups"), F.bit_xor("group").over(at_token).alias("holders"))
    shared = held.where("groups > 1").groupBy(F.col("holders").alias("token"), "group").agg(F.min("n").alias("n"), F.min("at").alias("at"))
    shared = stored(shared, "shared-shingles")
    # Nodes of one group share its very first shingle, also where no other group holds that.
    inside = nodes.groupBy("group").agg(F.min("n").alias("n"), F.count("*").alias("nodes")).where("nodes > 1")
    inside = inside.select(F.col("group").alias("token"), "group", "n", F.lit(0).alias("at"))

    links = stored(_verified(_first_pairs(shared, nodes), nodes, docs), "links")
    more = stored(_verified(_other_pairs(shared.unionByName(inside), nodes, connected(links)), nodes, docs), "links")
    labels = connected(links if more.isEmpty() else links.unionAll(more))

    found = members.select("doc_id", "n", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = found.join(smallest, "component", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
