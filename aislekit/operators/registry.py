"""The first-order registry: for each (user, service, delivery type) the day
of its first eligible order and all order ids of that day.

The first order is found in two partial aggregations: per key and day
(order ids of the day), then per key (the earliest day and its ids via
``min_by``). Rows of a heavy user spread over days in the first shuffle, so
no single task receives all of that user's orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from aislekit.functions.rules import between_days, sorted_distinct
from aislekit.operators.eligibility import ELIGIBLE_ORDERS_SQL, mapped_orders

REGISTRY_KEYS = ("user_id", "service_name", "delivery_type")
REGISTRY_COLUMNS = (*REGISTRY_KEYS, "first_order_dt", "first_order_id_arr")
REGISTRY_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("service_name", StringType()),
        StructField("delivery_type", StringType()),
        StructField("first_order_id_arr", ArrayType(StringType())),
        StructField("first_order_dt", DateType()),
    ]
)


def first_orders(mapped: DataFrame) -> DataFrame:
    """First order day and that day's order ids per registry key."""
    per_day = mapped.groupBy(*REGISTRY_KEYS, "event_date").agg(sorted_distinct("order_id").alias("ids"))
    return per_day.groupBy(*REGISTRY_KEYS).agg(
        F.min("event_date").alias("first_order_dt"),
        F.min_by("ids", "event_date").alias("first_order_id_arr"),
    )


def first_orders_history(orders: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """The registry as of ``cutoff`` (inclusive) from all eligible orders."""
    mapped = mapped_orders(orders)
    if cutoff is not None:
        mapped = mapped.where(F.col("event_date") <= F.lit(cutoff))
    return first_orders(mapped).select(*REGISTRY_COLUMNS)


def registry_as_of(registry: DataFrame, hi: dt.date) -> DataFrame:
    """The registry as it stood after day ``hi``, one row per key.

    A late order can register a key on an earlier day than the one it already
    has a row for; the earliest row counts until the later day is rerun."""
    return (
        registry.where(F.col("first_order_dt") <= F.lit(hi))
        .groupBy(*REGISTRY_KEYS)
        .agg(F.min_by("first_order_id_arr", "first_order_dt").alias("first_order_id_arr"), F.min("first_order_dt").alias("first_order_dt"))
        .select(*REGISTRY_COLUMNS)
    )


def history_keys(registry: DataFrame, lo: dt.date) -> DataFrame:
    """Keys registered before ``lo`` (partition-pruned read of the registry)."""
    return registry.where(F.col("first_order_dt") < F.lit(lo)).select(*REGISTRY_KEYS)


def registry_increment(orders: DataFrame, known_keys: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Registry rows for days [lo, hi]: keys with an eligible order in the
    range that are not among ``known_keys`` (those registered before ``lo``)."""
    in_range = mapped_orders(orders.where(between_days("created_dt", lo, hi)))
    fresh = in_range.join(known_keys, list(REGISTRY_KEYS), "left_anti")
    return first_orders(fresh).select(*REGISTRY_COLUMNS)


def merged_first_orders(registry: DataFrame, more: DataFrame) -> DataFrame:
    """The registry after ``more`` orders (``order_id, event_date`` and the
    keys) that it hasn't seen: an earlier day replaces a key's first day, the
    same day's orders join it, later ones change nothing."""
    known = registry.select(*REGISTRY_KEYS, F.col("first_order_dt").alias("event_date"), F.explode("first_order_id_arr").alias("order_id"))
    return first_orders(known.unionByName(more.select(*known.columns))).select(*REGISTRY_COLUMNS)


def new_buyers_daily(registry: DataFrame) -> DataFrame:
    """New buyers and their first-day orders per day, service and delivery type."""
    return registry.groupBy("first_order_dt", "service_name", "delivery_type").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.sum(F.size("first_order_id_arr")).cast("bigint").alias("first_orders"),
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

# Reference SQL (DuckDB) for the registry seeded from all orders (default cutoff:
# the last order day, i.e. every eligible order).
FIRST_ORDERS_HISTORY_SQL = f"""
WITH o AS ({ELIGIBLE_ORDERS_SQL}),
f AS (SELECT user_id, service_name, delivery_type, min(event_date) AS first_order_dt FROM o GROUP BY ALL)
SELECT f.user_id, f.service_name, f.delivery_type, f.first_order_dt,
  list_sort(list_distinct(list(o.order_id))) AS first_order_id_arr
FROM f JOIN o ON o.user_id = f.user_id AND o.service_name = f.service_name
  AND o.delivery_type = f.delivery_type AND o.event_date = f.first_order_dt
GROUP BY ALL
"""

# Reference SQL (DuckDB) for new buyers per day.
NEW_BUYERS_DAILY_SQL = f"""
WITH r AS ({FIRST_ORDERS_HISTORY_SQL})
SELECT first_order_dt, service_name, delivery_type, count(*) AS new_users,
  sum(len(first_order_id_arr))::BIGINT AS first_orders
FROM r GROUP BY ALL
"""
