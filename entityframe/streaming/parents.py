"""Joining orders to their accounts while both arrive as streams.

An order may wait for its account, or an account for its orders, for any time.
So each micro-batch keeps the lines it used in a table of its own; a later
micro-batch, also one after a restart, joins what is new to what waits there.
It writes every order that it can tell more about, and a reader takes each
order's newest row. A repeated micro-batch replaces what it wrote.

Of lines with one key the first by (load_no, path, line_no) counts. One that
arrives late but stands before the line used so far takes its place, so neither
the size of micro-batches nor the pace of either stream changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.tags import payload, tag_of
from entityframe.sources.lines import parse_lines, with_key_columns
from entityframe.sources.store import stream_lines
from entityframe.streaming.kinds import drain, numbered

# An account's own line has no order_id; ``label`` is an order's status and an account's tier.
USED = "account string, order_id bigint, place struct<load_no: bigint, path: string, line_no: bigint>, label string"
JOINED = "account string, order_id bigint, status string, tier string, ready_load bigint"


def _text(name: str) -> Column:
    value = F.try_element_at("properties", F.lit(name))
    return F.when(tag_of(value) == "stringValue", payload(value, "stringValue"))


def _first(rows: DataFrame) -> DataFrame:
    """The first line (USED) of each account and order."""
    first = rows.groupBy("account", "order_id").agg(F.min(F.struct("place", "label")).alias("f"))
    return first.select("account", "order_id", "f.place", "f.label")


def used_lines(lines: DataFrame) -> DataFrame:
    """Of a numbered lines frame, the first line (USED) of each named account and of each order (id) right below one."""
    rows = with_key_columns(parse_lines(lines).where(F.col("reason").isNull()).drop("reason"))
    is_account = (F.col("depth") == 1) & (F.col("kind") == "account")
    is_order = (F.col("depth") == 2) & (F.col("kind") == "order") & (F.col("parent_kind") == "account") & F.col("key_id").isNotNull()
    rows = rows.select(
        F.when(is_account, F.col("key_name")).when(is_order, F.col("parent_name")).alias("account"),
        F.when(is_order, F.col("key_id")).alias("order_id"),
        F.struct("load_no", "path", "line_no").alias("place"),
        F.when(is_order, _text("status")).otherwise(_text("tier")).alias("label"),
    )
    return _first(rows.where(F.col("account").isNotNull()))


def _not_known(found: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``found`` whose key ``known`` lacks or has from a later line only."""
    a, b = found.alias("a"), known.alias("b")
    same = (F.col("a.account") == F.col("b.account")) & F.col("a.order_id").eqNullSafe(F.col("b.order_id"))
    return a.join(b, same & (F.col("b.place") <= F.col("a.place")), "left_anti")


def joined(new: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (JOINED) of all orders about which ``new`` says more than ``known``; both are USED."""
    is_order = F.col("order_id").isNotNull()
    new_accounts = new.where(~is_order).select("account")
    waiting = known.where(is_order).join(new_accounts, "account", "left_semi")
    orders = _first(new.where(is_order).unionByName(waiting))
    accounts = _first(new.unionByName(known).where(~is_order))
    accounts = accounts.select("account", F.col("label").alias("tier"), F.col("place.load_no").alias("_load"))
    ready = F.when(F.col("_load").isNotNull(), F.greatest("place.load_no", "_load"))
    return orders.join(accounts, "account", "left").select(
        "account", "order_id", F.col("label").alias("status"), "tier", ready.alias("ready_load")
    )


def follow_orders(
    spark: SparkSession, store: str, state: str, orders_per_trigger: int | None = None, accounts_per_trigger: int | None = None
) -> None:
    """Take in the orders and accounts that ``store`` got since the last call with the same ``state`` folder.

    The two kinds are streams of their own, each with its own number of files
    for a micro-batch; both folders must exist. Each micro-batch looks through
    the keys used so far, so a long history calls for large micro-batches.
    """

    def step(batch: DataFrame, number: int) -> None:
        # Not the session of the stream's definition: a micro-batch has its own.
        session = batch.sparkSession
        known = session.createDataFrame([], USED)
        if number:
            known = session.read.schema(f"{USED}, batch bigint").parquet(f"{state}/used").where(F.col("batch") < number).drop("batch")
        folder = f"{state}/used/batch={number}"
        _not_known(used_lines(numbered(batch)), known).write.mode("overwrite").parquet(folder)
        joined(session.read.schema(USED).parquet(folder), known).write.mode("overwrite").parquet(f"{state}/joined/batch={number}")

    orders = stream_lines(spark, store, "order", orders_per_trigger)
    accounts = stream_lines(spark, store, "account", accounts_per_trigger)
    drain(orders.unionByName(accounts), f"{state}/checkpoint", batch=step)


def read_orders(spark: SparkSession, state: str) -> DataFrame:
    """Every order so far (JOINED); ``ready_load`` is the load that completed the pair, NULL while the account is missing."""
    rows = spark.read.schema(f"{JOINED}, batch bigint").parquet(f"{state}/joined")
    newest = F.max_by(F.struct("status", "tier", "ready_load"), "batch").alias("r")
    return rows.groupBy("account", "order_id").agg(newest).select("account", "order_id", "r.*")
