"""Purchases that the app reports against the order system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.rules import first_match
from aislekit.operators.eligibility import PURCHASE_EVENT


def purchase_tracking(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order id found on either side, with its purchase events and
    a status: ``app_only``, ``order_only``, ``cancelled``, ``other_user`` (no
    event comes from the buyer) or ``ok``.

    Both sides are stacked and added up per order and user, then per order.
    Without a join, an order id with very many events is combined early.
    """
    reported = events.where((F.col("event_name") == PURCHASE_EVENT) & (F.col("order_id") != "")).dropDuplicates(["event_id"])
    app = reported.select("order_id", "user_id", F.lit(1).alias("n"), F.col("event_date").alias("app_date"))
    shop = orders.select("order_id", "user_id", F.col("created_dt").alias("order_date"), "order_source", F.coalesce("is_cancelled", F.lit(0)).alias("cancelled"))
    sides = app.unionByName(shop, allowMissingColumns=True)
    columns = [F.min("app_date").alias("app_date"), *[F.max(c).alias(c) for c in ("order_date", "order_source", "cancelled")]]
    per_user = sides.groupBy("order_id", "user_id").agg(F.sum("n").alias("n"), *columns)
    same_user = F.col("user_id").isNotNull() & F.col("app_date").isNotNull() & F.col("order_date").isNotNull()
    found = per_user.groupBy("order_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_events"), *columns, F.max(same_user).alias("same_user"))
    status = first_match(
        [
            (F.col("order_date").isNull(), "app_only"),
            (F.col("n_events") == 0, "order_only"),
            (F.col("cancelled") == 1, "cancelled"),
            (~F.col("same_user"), "other_user"),
        ],
        "ok",
    )
    return found.select("order_id", "n_events", "app_date", "order_date", "order_source", status.alias("status"))


# Reference SQL (DuckDB) for purchases against orders.
PURCHASE_TRACKING_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE event_name = '{PURCHASE_EVENT}' AND order_id <> ''),
a AS (SELECT order_id, count(*) AS n, min(event_date) AS app_date, list(user_id) AS users FROM e GROUP BY order_id),
o AS (SELECT DISTINCT ON (order_id) * FROM delivery_orders)
SELECT order_id, coalesce(n, 0) AS n_events, app_date, created_dt AS order_date, order_source,
  CASE WHEN created_dt IS NULL THEN 'app_only' WHEN n IS NULL THEN 'order_only' WHEN is_cancelled = 1 THEN 'cancelled'
       WHEN NOT coalesce(list_contains(users, user_id), false) THEN 'other_user' ELSE 'ok' END AS status
FROM a FULL JOIN o USING (order_id)
"""
