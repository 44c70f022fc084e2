"""Reports built on the mart's building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.operators.eligibility import mapped_orders
from aislekit.operators.orders import ORDER_GROUPS_SQL, order_groups
from aislekit.operators.registry import FIRST_ORDERS_HISTORY_SQL, REGISTRY_KEYS, first_orders

BUYER_KEYS = ("event_date", "service_name", "delivery_type")


def buyer_mix_daily(orders: DataFrame, economics: DataFrame) -> DataFrame:
    """Buyers per day, service and delivery type, split into new buyers (the
    day is their first order day for that service and delivery type) and
    returning ones, with the money each group paid.

    Orders are mapped and deduplicated once and feed both the order groups
    and the registry; a buyer's money is summed over OS and city first."""
    mapped = mapped_orders(orders)
    registry = first_orders(mapped).select(*REGISTRY_KEYS, "first_order_dt")
    spend = order_groups(mapped, economics).groupBy("event_date", *REGISTRY_KEYS).agg(
        F.sum("money_paid").alias("paid")
    )
    flagged = spend.join(registry, list(REGISTRY_KEYS), "left").withColumn(
        "is_new", F.col("first_order_dt") == F.col("event_date")
    )
    return flagged.groupBy(*BUYER_KEYS).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_buyers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_buyers"),
        F.sum("paid").cast("decimal(28,3)").alias("money_paid"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("paid"))), F.lit(0)).cast("decimal(28,3)").alias("new_money_paid"),
    )


# Reference SQL (DuckDB) for the daily buyer mix.
BUYER_MIX_DAILY_SQL = f"""
WITH g AS ({ORDER_GROUPS_SQL}),
s AS (SELECT event_date, user_id, service_name, delivery_type, sum(money_paid) AS paid FROM g GROUP BY ALL),
r AS ({FIRST_ORDERS_HISTORY_SQL}),
f AS (
  SELECT s.*, r.first_order_dt = s.event_date AS is_new
  FROM s LEFT JOIN r ON r.user_id = s.user_id AND r.service_name = s.service_name AND r.delivery_type = s.delivery_type
)
SELECT event_date, service_name, delivery_type, count(*) AS buyers,
  count(*) FILTER (WHERE is_new) AS new_buyers, count(*) FILTER (WHERE NOT is_new) AS returning_buyers,
  sum(paid)::DECIMAL(28,3) AS money_paid, coalesce(sum(paid) FILTER (WHERE is_new), 0)::DECIMAL(28,3) AS new_money_paid
FROM f GROUP BY ALL
"""
