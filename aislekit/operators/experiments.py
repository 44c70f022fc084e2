"""Results of A/B tests: who was exposed, and what they ordered afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.operators.eligibility import ELIGIBLE_EVENTS_SQL, ELIGIBLE_ORDERS_SQL, mapped_events, mapped_orders
from aislekit.operators.joins import join_small


def first_exposures(events: DataFrame) -> DataFrame:
    """``user_id, ab_group, exposed_ts``: when a user first met a group."""
    met = mapped_events(events).select("user_id", "event_ts", F.explode("ab").alias("ab_group")).where("ab_group is not null")
    return met.groupBy("user_id", "ab_group").agg(F.min("event_ts").alias("exposed_ts"))


def ab_test_readout(events: DataFrame, orders: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Per group: exposed users, those who ordered at or after their exposure,
    their orders and money, and the spend of all exposed users.

    A user's exposures are one row per group and an order one row, so the join
    grows with the orders. It is summed per user and group before the groups
    are added up; a user with very many orders is split by adaptive execution.
    """
    blocked = blocked_users.where("user_id is not null").select(F.col("user_id").cast("string").alias("user_id")).distinct()
    exposed = join_small(first_exposures(events), blocked, "user_id", "left_anti").alias("e")
    bought = mapped_orders(orders).select("user_id", "created_ts", "order_price").alias("o")
    after = (F.col("e.user_id") == F.col("o.user_id")) & (F.col("o.created_ts") >= F.col("e.exposed_ts"))
    outcomes = exposed.join(bought, after, "left").groupBy("e.user_id", "ab_group").agg(
        F.count("created_ts").alias("n"), F.coalesce(F.sum("order_price"), F.lit(0)).cast("decimal(28,3)").alias("spend")
    )
    spend = F.col("spend").cast("double")
    return outcomes.groupBy("ab_group").agg(
        F.count("*").alias("n_users"),
        F.count_if(F.col("n") > 0).alias("n_buyers"),
        F.sum("n").alias("n_orders"),
        F.sum("spend").cast("decimal(28,3)").alias("money_paid"),
        (F.count_if(F.col("n") > 0) / F.count("*")).alias("conversion"),
        F.avg(spend).alias("mean_spend"),
        F.stddev_samp(spend).alias("sd_spend"),
    )


# Reference SQL (DuckDB) for the A/B readout.
AB_TEST_READOUT_SQL = f"""
WITH ev AS (SELECT event_id FROM ({ELIGIBLE_EVENTS_SQL})),
met AS (SELECT user_id, event_ts, unnest(ab) AS ab_group FROM app_events WHERE event_id IN (FROM ev)),
e AS (
  SELECT user_id, ab_group, min(event_ts) AS ts FROM met
  WHERE ab_group IS NOT NULL AND user_id NOT IN (SELECT user_id FROM blocked_users WHERE user_id IS NOT NULL) GROUP BY ALL
),
o AS ({ELIGIBLE_ORDERS_SQL}),
u AS (
  SELECT e.user_id, ab_group, count(order_id) AS n, coalesce(sum(order_price), 0) AS spend
  FROM e LEFT JOIN o ON o.user_id = e.user_id AND o.created_ts >= e.ts GROUP BY ALL
)
SELECT ab_group, count(*) AS n_users, count(*) FILTER (WHERE n > 0) AS n_buyers, sum(n)::BIGINT AS n_orders,
  sum(spend)::DECIMAL(28,3) AS money_paid, n_buyers / n_users AS conversion,
  avg(spend::DOUBLE) AS mean_spend, stddev_samp(spend::DOUBLE) AS sd_spend
FROM u GROUP BY ab_group
"""
