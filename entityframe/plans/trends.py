"""How devices, accounts and products behave over time: gapless series, cohorts, pairs and restated days.

Each job aggregates in every task before its shuffle, so a device, account or
day that holds a large share of the rows reaches a single task only as sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.timeparts import utc_date
from entityframe.plans.common import exact, numeric, store_entities, store_valid_lines
from entityframe.plans.reports import of_kind, order_items

# Codes of one order that one task pairs with the order's other codes.
CODES_PER_TASK = 1_000


def device_readings(ents: DataFrame) -> DataFrame:
    """Readings under a named device that say when they were taken: device, reading_id, at, temp (finite, or NULL)."""
    own = (F.col("depth") == 2) & (F.col("parent_kind") == "device") & F.col("parent_name").isNotNull()
    rows = of_kind(ents, "reading").where(own & F.col("key_id").isNotNull())
    rows = rows.select(
        F.col("parent_name").alias("device"), F.col("key_id").alias("reading_id"),
        exact("at", "timestampValue", "timestamp").alias("at"), numeric("temp").alias("temp"),
    )
    return rows.where(F.col("at").isNotNull())


def daily_series(readings: DataFrame) -> DataFrame:
    """One row per device and UTC day from its first to its last reading, the last known temperature carried on."""
    known = F.when(F.col("temp").isNotNull(), F.struct("at", "reading_id", "temp"))
    days = readings.groupBy("device", utc_date(F.col("at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max(known).alias("known")
    )
    by_day = Window.partitionBy("device").orderBy("day")
    days = days.withColumn("last", F.last("known", ignorenulls=True).over(by_day))
    # Each day with readings also stands for the silent days up to the next one.
    next_day = F.coalesce(F.lead("day").over(by_day), F.date_add("day", 1))
    days = days.withColumn("until", F.date_sub(next_day, 1))
    filled = days.select("*", F.explode(F.sequence("day", "until")).alias("on"))
    return filled.select(
        "device", F.col("on").alias("day"),
        F.when(F.col("on") == F.col("day"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_readings"),
        F.col("last.temp").alias("last_temp"), utc_date(F.col("last.at")).alias("temp_day"),
    )


def device_daily_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored device's readings as a daily series without gaps."""
    return daily_series(device_readings(store_entities(spark, tables, ["reading"])))


def retention(orders: DataFrame) -> DataFrame:
    """Accounts by the month of their first order, and what they order in each month after it.

    ``orders``: account, placed, total. One row per cohort and month in which
    any of its accounts ordered.
    """
    month = F.trunc(utc_date(F.col("placed")), "month")
    active = orders.groupBy("account", month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("account")))
    since = F.months_between("month", "cohort").cast("int")
    rows = active.groupBy("cohort", since.alias("months")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("n").alias("n_orders"), F.sum("total").alias("revenue")
    )
    # Every account of a cohort ordered in its first month. One row per month of the calendar is left here.
    size = F.max(F.when(F.col("months") == 0, F.col("n_accounts"))).over(Window.partitionBy("cohort"))
    rows = rows.withColumn("cohort_size", size)
    share = F.col("n_accounts") / F.col("cohort_size")
    return rows.select("cohort", "months", "cohort_size", "n_accounts", share.alias("share"), "n_orders", "revenue")


def account_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Retention of the accounts that parent the stored orders."""
    orders = of_kind(store_entities(spark, tables, ["order"]), "order")
    orders = orders.where((F.col("parent_kind") == "account") & F.col("parent_name").isNotNull()).select(
        F.col("parent_name").alias("account"), exact("placed", "timestampValue", "timestamp").alias("placed"),
        numeric("total").alias("total"),
    )
    return retention(orders.where(F.col("placed").isNotNull()))


def code_pairs(items: DataFrame, codes_per_task: int = CODES_PER_TASK) -> DataFrame:
    """Pairs of codes that occur in one order, with their orders and how much more often than by chance.

    ``items``: order_key (any type) and sku; repeated rows count once. Orders
    are joined with themselves; one with many codes is cut into parts of about
    ``codes_per_task`` codes, each paired with the whole order on its own, so
    no task has to make all pairs of a very large order.
    """
    # Every use below needs all of these rows, so Spark works out and shuffles them once. The struct is never NULL:
    # a join on the key itself would first filter the rows on its side, which then were no longer the same.
    items = items.where(F.col("sku").isNotNull()).select(F.struct("order_key").alias("order"), "sku").distinct()
    # Rows without a key count as one order, which makes no pairs.
    sizes = items.groupBy("order").agg(F.count("order.order_key").alias("_n"))
    parts = F.ceil(F.col("_n") / F.lit(codes_per_task)).cast("int")
    sized = items.join(sizes.where(F.col("_n") > 1).withColumn("_parts", parts), "order")
    own = F.pmod(F.xxhash64("sku"), F.col("_parts")).cast("int")
    left = sized.select("order", F.col("sku").alias("sku_a"), own.alias("_part"))
    right = sized.select("order", F.col("sku").alias("sku_b"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = left.join(right, ["order", "_part"]).where(F.col("sku_a") < F.col("sku_b"))
    pairs = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_orders"))
    per_code = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    # All orders have a size. A plain count would not need the codes, and so would shuffle the orders anew.
    total = sizes.agg(F.count_if(F.col("_n") >= 0).alias("n_all"))
    of = lambda side: per_code.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"n_{side}"))
    # The total is a single row.
    out = pairs.join(of("a"), "sku_a").join(of("b"), "sku_b").join(F.broadcast(total))
    lift = F.col("n_orders").cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select("sku_a", "sku_b", "n_orders", "n_a", "n_b", lift.alias("lift"))


def sku_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Product codes that stored orders hold together."""
    return code_pairs(order_items(spark, tables).withColumnRenamed("key_path", "order_key"))


def restated_days(versions: DataFrame) -> DataFrame:
    """Each day's orders as known at its end, and as the latest versions say.

    ``versions``: every stored version of every order: key_path, load_no,
    line_no, loaded_at (never falling with load_no), placed, total. A version
    counts at the end of a day if it was loaded by then and the next one was not.
    """
    by_key = Window.partitionBy("key_path").orderBy("load_no", "line_no")
    rows = versions.select("*", F.lead("loaded_at").over(by_key).alias("_next"), F.lead("load_no").over(by_key).isNull().alias("final"))
    rows = rows.where(F.col("placed").isNotNull()).withColumn("day", utc_date(F.col("placed")))
    known = lambda at: utc_date(at) <= F.col("day")
    rows = rows.withColumn("first", known(F.col("loaded_at")) & ~F.coalesce(known(F.col("_next")), F.lit(False)))
    # Usually one version of a key counts in both reports; an edited order may bring two.
    total = lambda report: F.max(F.when(F.col(report), F.col("total")))
    orders = rows.where(F.col("first") | F.col("final")).groupBy("day", "key_path").agg(
        F.max("first").alias("first"), F.max("final").alias("final"),
        total("first").alias("total_first"), total("final").alias("total_final"),
    )
    n = lambda condition: F.sum(condition.cast("bigint"))
    return orders.groupBy("day").agg(
        n(F.col("first")).alias("n_first"), F.sum("total_first").alias("revenue_first"),
        n(F.col("final")).alias("n_final"), F.sum("total_final").alias("revenue_final"),
        n(F.col("final") & ~F.col("first")).alias("n_added"), n(F.col("first") & ~F.col("final")).alias("n_removed"),
    )


def daily_revenue_restated(spark: SparkSession, tables: str) -> DataFrame:
    """The stored orders' days, as first reported and as they stand now."""
    orders = of_kind(store_valid_lines(spark, tables, ["order"]), "order")
    return restated_days(orders.select(
        "key_path", "load_no", "line_no", "loaded_at",
        exact("placed", "timestampValue", "timestamp").alias("placed"), numeric("total").alias("total"),
    ))
