"""Weekly cohorts of new buyers and how many of them order again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.operators.eligibility import ELIGIBLE_ORDERS_SQL, mapped_orders
from aislekit.operators.registry import FIRST_ORDERS_HISTORY_SQL, REGISTRY_KEYS

COHORT = ("service_name", "delivery_type", "cohort_week")


def week_of(day: str) -> Column:
    """The Monday of a day's week."""
    return F.trunc(day, "week")


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per service, delivery type, cohort week and later week: new buyers of
    the cohort, those of them who ordered in that week, and their money.

    A buyer joins the cohort of the week of their first order, which is the
    first of their weeks with orders. Orders are summed per buyer and week
    first, so all later steps see a row per buyer and week at most. Weeks in
    which nobody ordered have rows too, up to the last order's week.
    """
    weekly = mapped_orders(orders).groupBy(*REGISTRY_KEYS, week_of("event_date").alias("week")).agg(F.sum("order_price").alias("money"))
    first = weekly.groupBy(*REGISTRY_KEYS).agg(F.min("week").alias("cohort_week"))
    week_no = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")
    active = weekly.join(first, list(REGISTRY_KEYS)).groupBy(*COHORT, week_no).agg(
        F.count("*").alias("n_active"), F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(28,3)").alias("money_paid")
    )
    last = weekly.agg(F.max("week")).first()[0]
    weeks = F.sequence(F.lit(0), F.floor(F.date_diff(F.lit(last), "cohort_week") / 7).cast("int"))
    grid = active.where("week_no = 0").select(*COHORT, F.col("n_active").alias("n_new"), F.explode(weeks).alias("week_no"))
    filled = grid.join(active, [*COHORT, "week_no"], "left")
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    money = F.coalesce("money_paid", F.lit(0)).cast("decimal(28,3)")
    return filled.select(*COHORT, "week_no", "n_new", n_active.alias("n_active"), money.alias("money_paid"), (n_active / F.col("n_new")).alias("retention"))


# Reference SQL (DuckDB) for retention by cohort.
BUYER_RETENTION_SQL = f"""
WITH o AS ({ELIGIBLE_ORDERS_SQL}),
r AS (SELECT *, date_trunc('week', first_order_dt)::DATE AS cohort_week FROM ({FIRST_ORDERS_HISTORY_SQL})),
c AS (SELECT service_name, delivery_type, cohort_week, count(*) AS n_new FROM r GROUP BY ALL),
g AS (SELECT *, unnest(range(0, (SELECT date_diff('day', cohort_week, max(date_trunc('week', event_date)::DATE)) // 7 + 1 FROM o))) AS week_no FROM c),
a AS (
  SELECT r.service_name, r.delivery_type, cohort_week, date_diff('day', cohort_week, event_date) // 7 AS week_no,
    count(DISTINCT r.user_id) AS n_active, sum(order_price) AS money
  FROM r JOIN o USING (user_id, service_name, delivery_type) GROUP BY ALL
)
SELECT service_name, delivery_type, cohort_week, week_no::INTEGER AS week_no, n_new, coalesce(n_active, 0) AS n_active,
  coalesce(money, 0)::DECIMAL(28,3) AS money_paid, coalesce(n_active, 0) / n_new AS retention
FROM g LEFT JOIN a USING (service_name, delivery_type, cohort_week, week_no)
"""
