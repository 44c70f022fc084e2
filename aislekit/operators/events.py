"""Daily event rollup per user and raw service: the pre-aggregated view the
funnel analysts query for recent activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ("event_date", "user_id", "service_name")


def event_rollup(events: DataFrame, today: dt.date, days: int | None = 30) -> DataFrame:
    """Distinct events and distinct event names per (day, user, raw service)
    over ``today - days <= event_date < today`` (no lower bound if ``days``
    is None). Repeated rows (same event id) count once."""
    window = F.col("event_date") < F.lit(today)
    if days is not None:
        window = window & (F.col("event_date") >= F.lit(today - dt.timedelta(days=days)))
    return (
        events.where(window)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.sort_array(F.collect_set("event_name")).alias("events"),
        )
    )


# Reference SQL (DuckDB) for the 30-day rollup with the default day (the day
# after the last event day).
EVENT_ROLLUP_SQL = """
WITH t AS (SELECT max(event_date) + 1 AS today FROM app_events)
SELECT event_date, user_id, service_name, count(DISTINCT event_id) AS event_count,
  list_sort(list_distinct(list(event_name))) AS events
FROM app_events, t
WHERE event_date < t.today AND event_date >= t.today - 30
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the rollup over all days before the default day.
EVENT_ROLLUP_ALL_DAYS_SQL = """
WITH t AS (SELECT max(event_date) + 1 AS today FROM app_events)
SELECT event_date, user_id, service_name, count(DISTINCT event_id) AS event_count,
  list_sort(list_distinct(list(event_name))) AS events
FROM app_events, t WHERE event_date < t.today
GROUP BY ALL
"""
