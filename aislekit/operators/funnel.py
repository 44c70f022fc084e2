"""Event-side aggregates of the mart: funnel flags and activity per
(day, user, OS, service, delivery type), plus daily summaries.

Flags and activity columns share one grouping, so the mart computes them in
one aggregation (one shuffle of pre-combined rows). Every aggregate here is
idempotent (max, set, min, max_by), so repeated event rows need no separate
deduplication pass, and the partial (map-side) aggregation absorbs hot users
before the shuffle; groups left together ``by_user`` spread them by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.rules import (
    sorted_distinct,
    sorted_distinct_elements,
    valid_id,
)
from aislekit.operators.eligibility import (
    FLAG_COLUMNS,
    FUNNEL_EVENT_NAMES,
    FUNNEL_STEPS,
    PURCHASE_EVENT,
    sql_case,
    sql_list,
    EVENT_DELIVERY_TYPES,
    EVENT_SERVICES,
    UNATTRIBUTED,
    mapped_events,
)
from aislekit.operators.joins import shuffled_by_user

EVENT_KEYS = ("event_date", "user_id", "os_name", "service_name", "delivery_type")
ACTIVITY_COLUMNS = (
    "device_id_arr",
    "loyalty_card_id_arr",
    "city",
    "attribution_id",
    "app_version_name",
    "ab_arr",
    "order_id_app_arr",
)


def flag_aggregates() -> list[Column]:
    return [
        F.max(F.when(F.col("event_name").isin(*names), 1).otherwise(0)).alias(flag)
        for flag, names in FUNNEL_STEPS.items()
    ]


def activity_aggregates() -> list[Column]:
    def any_real(c: str) -> Column:
        return F.min(F.when(valid_id(c), F.col(c)))

    latest_version = F.max_by(
        F.col("app_version_name"),
        F.when(valid_id("app_version_name"), F.struct("event_ts", "event_id")),
    )
    return [
        sorted_distinct("device_id").alias("device_id_arr"),
        sorted_distinct("card_number").alias("loyalty_card_id_arr"),
        any_real("city").alias("city"),
        any_real("attribution_id").alias("attribution_id"),
        latest_version.alias("app_version_name"),
        sorted_distinct_elements("ab").alias("ab_arr"),
        sorted_distinct(F.when(F.col("event_name") == PURCHASE_EVENT, F.col("order_id"))).alias(
            "order_id_app_arr"
        ),
    ]


def event_groups(
    events: DataFrame,
    extra_keys: Sequence[str] = (),
    drop_numeric_services: bool = False,
    activity: bool = True,
    by_user: bool = False,
) -> DataFrame:
    """Flags (and activity columns) per event group of eligible events.

    ``by_user`` leaves the groups of a user together, for joins by user. The
    events are then shuffled before they are combined: each moves once, and no
    task has to hold the groups of a whole file."""
    keys = list(EVENT_KEYS) + list(extra_keys)
    aggs = flag_aggregates() + (activity_aggregates() if activity else [])
    mapped = mapped_events(events, drop_numeric_services)
    if by_user:
        mapped, keys = shuffled_by_user(mapped), [*keys, "day_part"]
    return mapped.groupBy(*keys).agg(*aggs)


def funnel_flags(events: DataFrame, drop_numeric_services: bool = False) -> DataFrame:
    """Fifteen did-it-happen flags per event group."""
    return event_groups(events, drop_numeric_services=drop_numeric_services, activity=False).select(
        *EVENT_KEYS, *FLAG_COLUMNS
    )


def numeric_service_guard(events: DataFrame) -> DataFrame:
    """Funnel flags without events whose raw service is a numeric code."""
    return funnel_flags(events, drop_numeric_services=True)


def activity_rollup(events: DataFrame) -> DataFrame:
    """Devices, cards, city, attribution, version, A/B groups and purchase
    order ids per event group."""
    groups = mapped_events(events).groupBy(*EVENT_KEYS).agg(*activity_aggregates())
    return groups.select(*EVENT_KEYS, *ACTIVITY_COLUMNS)


def funnel_daily_summary(events: DataFrame) -> DataFrame:
    """Distinct users reaching each step per day, service and delivery type.

    Users are first collapsed per (day, service, delivery type, user), which
    merges OS spellings, then counted with plain sums: two partial
    aggregations and no distinct-expansion of the rows.
    """
    keys = ["event_date", "service_name", "delivery_type"]
    per_user = mapped_events(events).groupBy(*keys, "user_id").agg(*flag_aggregates())
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.sum(F.col(f)).cast("bigint").alias(f"users_{f}") for f in FLAG_COLUMNS],
    )


# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(14/2),
# i.e. 0.8%, in 8 KB per group; small groups stay in the sketch's exact list
# mode.
SKETCH_LG_K = 14


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct-count estimate from an Apache DataSketches HLL sketch (the
    sketches are mergeable, so daily ones can be rolled up later)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_daily_users(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per day and mapped service."""
    return (
        mapped_events(events)
        .groupBy("event_date", "service_name")
        .agg(distinct_estimate("user_id", lg_k).alias("users_est"))
    )


def approx_funnel_reach(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per day and allow-listed event."""
    return (
        mapped_events(events)
        .groupBy("event_date", "event_name")
        .agg(distinct_estimate("user_id", lg_k).alias("users_est"))
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------

MAPPED_EVENTS_SQL = f"""
SELECT *, {sql_case('lower(service_name)', EVENT_SERVICES, UNATTRIBUTED)} AS mapped_service,
       {sql_case('lower(delivery_type)', EVENT_DELIVERY_TYPES, UNATTRIBUTED)} AS mapped_delivery
FROM app_events
WHERE event_name IN ({sql_list(FUNNEL_EVENT_NAMES)})
  AND user_id IS NOT NULL AND user_id NOT IN ('', 'unknown')
  AND service_name IS NOT NULL AND lower(service_name) <> 'market'
"""

FLAGS_SQL_COLUMNS = ",\n  ".join(
    f"max(CASE WHEN event_name IN ({sql_list(names)}) THEN 1 ELSE 0 END)::INTEGER AS {flag}"
    for flag, names in FUNNEL_STEPS.items()
)

# Reference SQL (DuckDB) for the funnel flags.
FUNNEL_FLAGS_SQL = f"""
WITH e AS ({MAPPED_EVENTS_SQL})
SELECT event_date, user_id, os_name, mapped_service AS service_name, mapped_delivery AS delivery_type,
  {FLAGS_SQL_COLUMNS}
FROM e GROUP BY ALL
"""

# Reference SQL (DuckDB) for the funnel flags without numeric service codes.
NUMERIC_SERVICE_GUARD_SQL = f"""
WITH e AS ({MAPPED_EVENTS_SQL})
SELECT event_date, user_id, os_name, mapped_service AS service_name, mapped_delivery AS delivery_type,
  {FLAGS_SQL_COLUMNS}
FROM e WHERE NOT regexp_full_match(service_name, '[+-]?[0-9]+') GROUP BY ALL
"""

ACTIVITY_SQL_COLUMNS = f"""
  coalesce(list_sort(list_distinct(list(device_id) FILTER (WHERE device_id IS NOT NULL))), []) AS device_id_arr,
  coalesce(list_sort(list_distinct(list(card_number) FILTER (WHERE card_number IS NOT NULL))), []) AS loyalty_card_id_arr,
  min(city) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', 'unknown')) AS city,
  min(attribution_id) FILTER (WHERE attribution_id IS NOT NULL AND attribution_id NOT IN ('', 'unknown')) AS attribution_id,
  arg_max(app_version_name, (event_ts, event_id)) FILTER (WHERE app_version_name IS NOT NULL AND app_version_name NOT IN ('', 'unknown')) AS app_version_name,
  coalesce(list_sort(list_distinct(flatten(list(list_filter(ab, lambda x: x IS NOT NULL)) FILTER (WHERE ab IS NOT NULL)))), []) AS ab_arr,
  coalesce(list_sort(list_distinct(list(order_id) FILTER (WHERE order_id IS NOT NULL AND event_name = '{PURCHASE_EVENT}'))), []) AS order_id_app_arr
"""

# Reference SQL (DuckDB) for the activity rollup.
ACTIVITY_ROLLUP_SQL = f"""
WITH e AS ({MAPPED_EVENTS_SQL})
SELECT event_date, user_id, os_name, mapped_service AS service_name, mapped_delivery AS delivery_type,
{ACTIVITY_SQL_COLUMNS}
FROM e GROUP BY ALL
"""

# Reference SQL (DuckDB) for the daily funnel summary.
FUNNEL_DAILY_SUMMARY_SQL = f"""
WITH f AS ({FUNNEL_FLAGS_SQL})
SELECT event_date, service_name, delivery_type, count(DISTINCT user_id) AS n_users,
  {", ".join(f"count(DISTINCT user_id) FILTER (WHERE {flag} = 1) AS users_{flag}" for flag in FLAG_COLUMNS)}
FROM f GROUP BY ALL
"""


# The main path through the funnel, in order, for step-to-step conversion.
FUNNEL_PATH = (
    "app_launch_flg",
    "catalog_main_flg",
    "catalog_listing_flg",
    "product_screen_flg",
    "cart_visit_flg",
    "checkout_visit_flg",
    "pay_button_pushed_flg",
    "purchase_flg",
)


def funnel_conversion_daily(events: DataFrame) -> DataFrame:
    """Users reaching each step of the main path per day, service and
    delivery type, with the share of the previous step's users (flags are
    independent, so a share can exceed 1)."""
    summary = funnel_daily_summary(events)
    steps = F.array(
        *[F.struct(F.lit(i + 1).alias("step_no"), F.lit(f).alias("step"), F.col(f"users_{f}").alias("users")) for i, f in enumerate(FUNNEL_PATH)]
    )
    long = summary.select("event_date", "service_name", "delivery_type", F.explode(steps).alias("s")).select(
        "event_date", "service_name", "delivery_type", "s.*"
    )
    w = Window.partitionBy("event_date", "service_name", "delivery_type").orderBy("step_no")
    prev = F.lag("users").over(w)
    return long.select(
        "event_date",
        "service_name",
        "delivery_type",
        F.col("step_no").cast("int").alias("step_no"),
        "step",
        "users",
        prev.alias("prev_users"),
        F.when(prev > 0, F.col("users") / prev).alias("conversion"),
    )


# Reference SQL (DuckDB) for step-to-step conversion on the main path.
FUNNEL_CONVERSION_DAILY_SQL = f"""
WITH s AS ({FUNNEL_DAILY_SUMMARY_SQL}),
l AS (
  {" UNION ALL ".join(f"SELECT event_date, service_name, delivery_type, {i + 1} AS step_no, '{f}' AS step, users_{f} AS users FROM s" for i, f in enumerate(FUNNEL_PATH))}
)
SELECT event_date, service_name, delivery_type, step_no, step, users,
  lag(users) OVER w AS prev_users,
  CASE WHEN lag(users) OVER w > 0 THEN users / lag(users) OVER w END AS conversion
FROM l WINDOW w AS (PARTITION BY event_date, service_name, delivery_type ORDER BY step_no)
"""
