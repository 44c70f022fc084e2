"""Order-side aggregates of the mart: money, orders, cards, coupons and
products per (day, user, OS, city, delivery type, service)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions.rules import sorted_distinct, sorted_distinct_elements, utc_date
from aislekit.operators.eligibility import ELIGIBLE_ORDERS_SQL, mapped_orders
from aislekit.operators.joins import shuffled_by_user

ORDER_KEYS = ("event_date", "user_id", "os_name", "city", "delivery_type", "service_name")
MONEY = "decimal(18,3)"
# Economics amount -> mart column.
ECONOMICS_SUMS = {
    "cm_net_amt": "margin_paid",
    "dct_promo_amt": "dct_promo_amt",
    "dct_amt": "dct_amt",
    "net_revenue": "net_revenue",
    "cm2_amt": "cm2_amt",
}
MONEY_COLUMNS = ("money_paid", "margin_paid", "dct_promo_amt", "dct_amt", "net_revenue", "cm2_amt")
ORDER_ROLLUP_COLUMNS = (
    *ORDER_KEYS,
    "app_version_name",
    *MONEY_COLUMNS,
    "loyalty_card_id_arr",
    "order_arr",
    "coupon_arr",
    "product_arr",
)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, 0 when there is nothing to add, back in decimal(18,3)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def with_economics(mapped: DataFrame, economics: DataFrame) -> DataFrame:
    """Left-join each eligible order to its economics rows of the same day
    (k rows give k joined rows)."""
    econ = economics.select(
        F.col("create_date").alias("event_date"), "order_id", *ECONOMICS_SUMS, "coupon_name"
    )
    return mapped.join(econ, ["event_date", "order_id"], "left")


def order_aggregates() -> list[Column]:
    latest_version = F.max_by(
        F.col("app_version"),
        F.when(F.col("app_version").isNotNull(), F.struct("created_ts", "order_id")),
    )
    return [
        latest_version.alias("app_version_name"),
        money_sum("order_price").alias("money_paid"),
        *[money_sum(src).alias(dst) for src, dst in ECONOMICS_SUMS.items()],
        sorted_distinct("loyalty_card_id").alias("loyalty_card_id_arr"),
        sorted_distinct("order_id").alias("order_arr"),
        F.sort_array(F.collect_list("coupon_name")).alias("coupon_arr"),
        sorted_distinct_elements("list_sku").alias("product_arr"),
    ]


def order_groups(mapped: DataFrame, economics: DataFrame, extra_keys: Sequence[str] = (), by_user: bool = False) -> DataFrame:
    """Money and order sets per order group; ``by_user`` leaves the groups of a
    user together, for joins by user."""
    keys = list(ORDER_KEYS) + list(extra_keys)
    priced = with_economics(mapped, economics)
    if by_user:
        priced, keys = shuffled_by_user(priced), [*keys, "day_part"]
    return priced.groupBy(*keys).agg(*order_aggregates())


def order_rollup(orders: DataFrame, economics: DataFrame) -> DataFrame:
    """Money and order sets per order group."""
    return order_groups(mapped_orders(orders), economics).select(*ORDER_ROLLUP_COLUMNS)


def late_orders_missed(orders: DataFrame, lookback_days: int = 6) -> DataFrame:
    """Eligible orders that arrived too late for a daily lookback of
    ``lookback_days`` days (the load day is ``event_date + lookback_days`` or
    later), with how many days late they were."""
    m = mapped_orders(orders)
    load_day = utc_date("load_ts")
    return m.where(load_day >= F.date_add("event_date", lookback_days)).select(
        "order_id",
        "user_id",
        "event_date",
        "load_ts",
        F.datediff(load_day, F.col("event_date")).alias("days_late"),
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

ORDER_GROUPS_SQL = f"""
WITH o AS ({ELIGIBLE_ORDERS_SQL}),
j AS (
  SELECT o.*, e.cm_net_amt, e.dct_promo_amt, e.dct_amt, e.net_revenue, e.cm2_amt, e.coupon_name
  FROM o LEFT JOIN order_economics e ON e.create_date = o.event_date AND e.order_id = o.order_id
)
SELECT event_date, user_id, os_name, city, delivery_type, service_name,
  arg_max(app_version, (created_ts, order_id)) FILTER (WHERE app_version IS NOT NULL) AS app_version_name,
  coalesce(sum(order_price), 0)::DECIMAL(18,3) AS money_paid,
  coalesce(sum(cm_net_amt), 0)::DECIMAL(18,3) AS margin_paid,
  coalesce(sum(dct_promo_amt), 0)::DECIMAL(18,3) AS dct_promo_amt,
  coalesce(sum(dct_amt), 0)::DECIMAL(18,3) AS dct_amt,
  coalesce(sum(net_revenue), 0)::DECIMAL(18,3) AS net_revenue,
  coalesce(sum(cm2_amt), 0)::DECIMAL(18,3) AS cm2_amt,
  coalesce(list_sort(list_distinct(list(loyalty_card_id) FILTER (WHERE loyalty_card_id IS NOT NULL))), []) AS loyalty_card_id_arr,
  list_sort(list_distinct(list(order_id))) AS order_arr,
  coalesce(list_sort(list(coupon_name) FILTER (WHERE coupon_name IS NOT NULL)), []) AS coupon_arr,
  coalesce(list_sort(list_distinct(flatten(list(list_filter(list_sku, lambda x: x IS NOT NULL)) FILTER (WHERE list_sku IS NOT NULL)))), []) AS product_arr
FROM j GROUP BY ALL
"""

# Reference SQL (DuckDB) for the order rollup.
ORDER_ROLLUP_SQL = ORDER_GROUPS_SQL

# Reference SQL (DuckDB) for orders a six-day lookback misses.
LATE_ORDERS_MISSED_SQL = f"""
WITH o AS ({ELIGIBLE_ORDERS_SQL.replace('created_ts, lower', 'created_ts, load_ts, lower')})
SELECT order_id, user_id, event_date, load_ts,
  (CAST(timezone('UTC', load_ts) AS DATE) - event_date)::INTEGER AS days_late
FROM o WHERE CAST(timezone('UTC', load_ts) AS DATE) >= event_date + 6
"""
