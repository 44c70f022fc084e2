"""Single-operator delivery queries over a folder of tables; each reads
only the tables (and columns) its operator needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import cohorts, eligibility, events, experiments, funnel, mart, orders, registry, reports, tracking
from aislekit.sources.tables import MartInputs, event_day_span, read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_events")


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delivery_orders")


def eligible_orders_job(spark, base) -> DataFrame:
    return eligibility.eligible_orders(_orders(spark, base))


def eligible_events_job(spark, base) -> DataFrame:
    return eligibility.eligible_events(_events(spark, base))


def order_rollup_job(spark, base) -> DataFrame:
    return orders.order_rollup(_orders(spark, base), read_table(spark, base, "order_economics"))


def funnel_flags_job(spark, base) -> DataFrame:
    return funnel.funnel_flags(_events(spark, base))


def numeric_service_guard_job(spark, base) -> DataFrame:
    return funnel.numeric_service_guard(_events(spark, base))


def activity_rollup_job(spark, base) -> DataFrame:
    return funnel.activity_rollup(_events(spark, base))


def funnel_and_spend_job(spark, base) -> DataFrame:
    i = MartInputs.from_folder(spark, base)
    return mart.funnel_and_spend(i.orders, i.economics, i.events)


def open_dark_stores_job(spark, base) -> DataFrame:
    return mart.open_dark_stores(read_table(spark, base, "stores"))


def event_rollup_job(spark, base, today: dt.date | None = None, days: int | None = 30) -> DataFrame:
    ev = _events(spark, base)
    today = today or event_day_span(ev)[1] + dt.timedelta(days=1)
    return events.event_rollup(ev, today, days)


def late_orders_missed_job(spark, base, lookback_days: int = 6) -> DataFrame:
    return orders.late_orders_missed(_orders(spark, base), lookback_days)


def new_buyers_daily_job(spark, base) -> DataFrame:
    return registry.new_buyers_daily(registry.first_orders_history(_orders(spark, base)))


def funnel_daily_summary_job(spark, base) -> DataFrame:
    return funnel.funnel_daily_summary(_events(spark, base))


def approx_daily_users_job(spark, base) -> DataFrame:
    return funnel.approx_daily_users(_events(spark, base))


def approx_funnel_reach_job(spark, base) -> DataFrame:
    return funnel.approx_funnel_reach(_events(spark, base))


def buyer_mix_daily_job(spark, base) -> DataFrame:
    return reports.buyer_mix_daily(_orders(spark, base), read_table(spark, base, "order_economics"))


def funnel_conversion_daily_job(spark, base) -> DataFrame:
    return funnel.funnel_conversion_daily(_events(spark, base))


def ab_test_readout_job(spark, base) -> DataFrame:
    return experiments.ab_test_readout(_events(spark, base), _orders(spark, base), read_table(spark, base, "blocked_users"))


def buyer_retention_job(spark, base) -> DataFrame:
    return cohorts.buyer_retention(_orders(spark, base))


def purchase_tracking_job(spark, base) -> DataFrame:
    return tracking.purchase_tracking(_events(spark, base), _orders(spark, base))
