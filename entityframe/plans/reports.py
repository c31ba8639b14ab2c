"""Analytics over the entities of the store.

Aggregations group with partial (map-side) aggregation, so a hot parent such
as an account holding a tenth of all orders is combined in every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.convert import array_elements, entity_properties, lookup, typed
from entityframe.functions.tags import payload, tag_of
from entityframe.functions.text import normalized
from entityframe.functions.timeparts import seconds_between, utc_date, utc_hour_start, utc_month_start
from entityframe.operators.project import to_table
from entityframe.operators.schema import declared_schema
from entityframe.plans.common import exact, numeric, one_row_join, prop, read_table, store_entities, store_valid_lines

# The property holding each kind's event time.
EVENT_TIME_PROPERTY = {
    "test": "date",
    "order": "placed",
    "reading": "at",
    "account": "created",
    "device": "installed",
    "profile": "joined",
    "legacy": "when",
}


def of_kind(ents: DataFrame, kind: str) -> DataFrame:
    return ents.where(F.col("kind") == F.lit(kind))


def ancestor_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Descendants per root key element, with their share of all entities."""
    ents = store_entities(spark, tables)
    root = F.element_at("key_path", 1)
    children = (
        ents.where(F.col("depth") >= 2)
        .groupBy(root["kind"].alias("root_kind"), root["id"].alias("root_id"), root["name"].alias("root_name"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    roots = ents.where(F.col("depth") == 1).select(
        root["kind"].alias("root_kind"), root["id"].alias("root_id"), root["name"].alias("root_name"),
        F.lit(True).alias("_exists"),
    )
    keys = ["root_kind", "root_id", "root_name"]
    cond = [children[k].eqNullSafe(roots[k]) for k in keys]
    out = children.join(roots, cond, "left").select(*[children[k] for k in keys], "n_children", "_exists")
    total = ents.agg(F.count(F.lit(1)).alias("_total"))
    out = one_row_join(out, total)
    return out.select(
        *keys, "n_children", (F.col("n_children") / F.col("_total")).alias("share"),
        F.coalesce(F.col("_exists"), F.lit(False)).alias("root_exists"),
    )


def account_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per account name that parents an order or is an account: order count and revenue."""
    ents = store_entities(spark, tables, ["account", "order"])
    orders = (
        of_kind(ents, "order")
        .where((F.col("parent_kind") == "account") & F.col("parent_name").isNotNull())
        .groupBy(F.col("parent_name").alias("account"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(numeric("total")).alias("revenue"))
    )
    accounts = of_kind(ents, "account").where(F.col("depth") == 1).select(
        F.col("key_name").alias("account"),
        exact("name", "stringValue").alias("name"),
        F.lower(F.trim(exact("tier", "stringValue"))).alias("tier"),
    ).where(F.col("account").isNotNull())
    out = accounts.join(orders, "account", "full")
    return out.select(
        "account", "name", "tier", F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders"), "revenue"
    )


def top_accounts_by_revenue(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most revenue, ties by account name."""
    totals = account_order_totals(spark, tables).where(F.col("revenue").isNotNull())
    top = totals.orderBy(F.col("revenue").desc(), F.col("account").asc()).limit(n)
    # At most n rows remain, so one ordered window is cheap.
    w = Window.orderBy(F.col("revenue").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account", "n_orders", "revenue")


def order_items(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of each order's item list: the order's key, and sku and qty of the element entity."""
    orders = of_kind(store_entities(spark, tables, ["order"]), "order").withColumn("_items", prop("items"))
    orders = orders.where(tag_of(F.col("_items")) == "arrayValue")
    items = orders.select(
        "key_path", "parent_name", F.col("key_id").alias("order_id"),
        F.posexplode(array_elements(F.col("_items"))).alias("item_pos", "_e"),
    )
    is_entity = tag_of(F.col("_e")) == "entityValue"
    props = entity_properties(F.col("_e"))

    def field(name: str, tag: str, cast: str | None = None):
        v = lookup(props, name)
        p = F.when(is_entity & (tag_of(v) == tag), payload(v, tag))
        return p.try_cast(cast) if cast else p

    return items.select(
        "key_path", "parent_name", "order_id", F.col("item_pos").cast("int").alias("item_pos"),
        field("sku", "stringValue").alias("sku"), field("qty", "integerValue", "bigint").alias("qty"),
    )


def project_nested_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every order's items, named by the order's account and id."""
    return order_items(spark, tables).drop("key_path")


def sku_quantities(spark: SparkSession, tables: str) -> DataFrame:
    """Per product code: orders containing it, item rows and total quantity."""
    items = project_nested_items(spark, tables).where(F.col("sku").isNotNull())
    return items.groupBy("sku").agg(
        F.count_distinct(F.struct("parent_name", "order_id")).alias("n_orders"),
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
    )


def device_reading_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per device parenting readings: count, failures, time span and temperature range."""
    ents = store_entities(spark, tables, ["device", "reading"])
    readings = of_kind(ents, "reading").where((F.col("parent_kind") == "device") & F.col("parent_name").isNotNull())
    at = exact("at", "timestampValue", "timestamp")
    temp = numeric("temp")
    stats = readings.groupBy(F.col("parent_name").alias("device")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((exact("ok", "booleanValue") == "false").cast("long")).alias("n_failed"),
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
    )
    devices = of_kind(ents, "device").where(F.col("depth") == 1).select(
        F.col("key_name").alias("device"), exact("model", "stringValue").alias("model")
    )
    out = stats.join(devices, "device", "left")
    return out.select(
        "device", "model", "n", F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed"),
        "first_at", "last_at", "min_temp", "max_temp",
    )


def daily_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and revenue per UTC day of placing."""
    orders = of_kind(store_entities(spark, tables, ["order"]), "order")
    placed = exact("placed", "timestampValue", "timestamp")
    orders = orders.where(placed.isNotNull())
    return orders.groupBy(utc_date(placed).alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(numeric("total")).alias("revenue")
    )


def project_account_region(spark: SparkSession, tables: str) -> DataFrame:
    """Kind account on its declared schema, the nested region decoded as a struct."""
    ents = store_entities(spark, tables, ["account"])
    schema = declared_schema(read_table(spark, tables, "declared_fields"), "account")
    rows = to_table(of_kind(ents, "account"), schema, "lenient", keep=[F.col("key_name").alias("account")])
    return rows.select("account", "name", "tier", "credit", "active", "created", "region")


def account_region_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts and active accounts per country of the nested region."""
    rows = project_account_region(spark, tables)
    country = F.upper(F.trim(F.col("region.country")))
    return rows.groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum(F.col("active").cast("int")).cast("long").alias("_a")
    ).select("country", "n_accounts", F.coalesce(F.col("_a"), F.lit(0)).cast("long").alias("n_active"))


def message_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Test messages grouped by normalized form: entities and distinct raw variants."""
    tests = of_kind(store_entities(spark, tables, ["test"]), "test").withColumn("_m", exact("message", "stringValue"))
    tests = tests.where(F.col("_m").isNotNull()).withColumn("normalized", normalized(F.col("_m")))
    return tests.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_entities"), F.count_distinct("_m").alias("n_variants")
    )


def status_normalized_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and revenue per normalized status (NULL for a missing or non-string status)."""
    orders = of_kind(store_entities(spark, tables, ["order"]), "order")
    status = normalized(exact("status", "stringValue"))
    return orders.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(numeric("total")).alias("revenue")
    )


def profile_handle_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized handles shared by two or more profiles, with the profiles' names."""
    profiles = of_kind(store_entities(spark, tables, ["profile"]), "profile").withColumn("_h", exact("handle", "stringValue"))
    profiles = profiles.where(F.col("_h").isNotNull()).withColumn("normalized", normalized(F.col("_h")))
    groups = profiles.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_profiles"), F.array_sort(F.collect_list("key_name")).alias("profiles")
    )
    return groups.where(F.col("n_profiles") >= 2)


def profile_prefs_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles with nested preferences, the dotted top-level name and languages as columns."""
    profiles = of_kind(store_entities(spark, tables, ["profile"]), "profile")
    prefs = entity_properties(F.when(tag_of(prop("prefs")) == "entityValue", prop("prefs")))
    notify_v = lookup(prefs, "notify")
    notify = entity_properties(F.when(tag_of(notify_v) == "entityValue", notify_v))
    langs_v = prop("langs")
    langs = F.when(
        tag_of(langs_v) == "arrayValue",
        F.transform(array_elements(langs_v), lambda e: F.when(tag_of(e) == "stringValue", payload(e, "stringValue"))),
    )
    return profiles.select(
        F.col("key_name").alias("profile"),
        typed(prop("handle"), T.StringType()).alias("handle"),
        typed(lookup(prefs, "theme"), T.StringType()).alias("theme"),
        typed(lookup(notify, "email"), T.BooleanType()).alias("notify_email"),
        typed(lookup(notify, "days"), T.LongType()).alias("notify_days"),
        typed(prop("pref.theme"), T.StringType()).alias("pref_theme"),
        langs.alias("langs"),
    )


def reading_hourly_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly event-time windows of readings: count, readings with a temperature, mean temperature."""
    readings = of_kind(store_entities(spark, tables, ["reading"]), "reading")
    at = exact("at", "timestampValue", "timestamp")
    temp = numeric("temp")
    readings = readings.where(at.isNotNull())
    return readings.groupBy(utc_hour_start(at).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(temp).alias("n_temp"), F.avg(temp).alias("avg_temp")
    )


def event_time(kind_col=None):
    """Event time of a line: the timestampValue of its kind's event-time property."""
    kind = F.col("kind") if kind_col is None else kind_col
    expr = None
    for k, p in EVENT_TIME_PROPERTY.items():
        t = exact(p, "timestampValue", "timestamp")
        expr = F.when(kind == k, t) if expr is None else expr.when(kind == k, t)
    return expr


def _lags(spark: SparkSession, tables: str) -> DataFrame:
    lines = store_valid_lines(spark, tables).withColumn("_event", event_time())
    return lines.where(F.col("_event").isNotNull()).withColumn(
        "lag", seconds_between(F.col("loaded_at"), F.col("_event"))
    )


def late_lines_by_kind(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose event time lies more than an hour before loading, per kind."""
    return _lags(spark, tables).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.sum((F.col("lag") > 3600).cast("long")).alias("n_late"),
        F.sum((F.col("lag") < 0).cast("long")).alias("n_early"),
        F.max("lag").alias("max_lag"),
    )


def event_lag_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loading lag per kind (rank error 1/accuracy)."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = _lags(spark, tables).groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("kind", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_keys_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per kind and UTC load month, and per kind over the whole span."""
    lines = store_valid_lines(spark, tables).select(
        "kind", utc_month_start(F.col("loaded_at")).alias("month"), F.to_json("key_path").alias("_key")
    )
    out = lines.rollup("kind", "month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("_key", rsd).alias("approx_keys"),
        F.grouping_id().alias("_g"),
    )
    return out.where(F.col("_g") <= 1).select("kind", "month", "n_lines", "approx_keys")
