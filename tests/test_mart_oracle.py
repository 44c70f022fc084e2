"""Queries against independently written DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislekit.operators import checks, eligibility, events, funnel, mart, orders, registry, reports
from aislekit.operators import labels as LBL
from aislekit.operators import rates as RT
from aislekit.operators import suppliers as S
from aislekit.plans import labelling as LP
from aislekit.plans import rates as RP
from aislekit.sources import reviews as RV
from aislekit.plans import delivery
from aislekit.plans import suppliers as SP
from aislekit.sources.tables import MartInputs

from oracle import assert_same


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return MartInputs.from_folder(spark, sf001)


def test_eligible_orders(inputs, sf001):
    assert_same(eligibility.eligible_orders(inputs.orders), sf001, eligibility.ELIGIBLE_ORDERS_SQL)


def test_eligible_events(inputs, sf001):
    assert_same(eligibility.eligible_events(inputs.events), sf001, eligibility.ELIGIBLE_EVENTS_SQL)


def test_funnel_flags(inputs, sf001):
    assert_same(funnel.funnel_flags(inputs.events), sf001, funnel.FUNNEL_FLAGS_SQL)


def test_numeric_service_guard(inputs, sf001):
    assert_same(funnel.numeric_service_guard(inputs.events), sf001, funnel.NUMERIC_SERVICE_GUARD_SQL)


def test_activity_rollup(inputs, sf001):
    assert_same(funnel.activity_rollup(inputs.events), sf001, funnel.ACTIVITY_ROLLUP_SQL)


def test_funnel_daily_summary(inputs, sf001):
    assert_same(funnel.funnel_daily_summary(inputs.events), sf001, funnel.FUNNEL_DAILY_SUMMARY_SQL)


def test_funnel_conversion_daily(inputs, sf001):
    assert_same(funnel.funnel_conversion_daily(inputs.events), sf001, funnel.FUNNEL_CONVERSION_DAILY_SQL)


def test_order_rollup(inputs, sf001):
    assert_same(orders.order_rollup(inputs.orders, inputs.economics), sf001, orders.ORDER_ROLLUP_SQL)


def test_late_orders(inputs, sf001):
    assert_same(orders.late_orders_missed(inputs.orders), sf001, orders.LATE_ORDERS_MISSED_SQL)


def test_funnel_and_spend(inputs, sf001):
    df = mart.funnel_and_spend(inputs.orders, inputs.economics, inputs.events)
    assert_same(df, sf001, mart.FUNNEL_AND_SPEND_SQL)


def test_open_dark_stores(inputs, sf001):
    assert_same(mart.open_dark_stores(inputs.stores), sf001, mart.OPEN_DARK_STORES_SQL)


def test_first_orders_history(inputs, sf001):
    assert_same(registry.first_orders_history(inputs.orders), sf001, registry.FIRST_ORDERS_HISTORY_SQL)


def test_new_buyers(inputs, sf001):
    df = registry.new_buyers_daily(registry.first_orders_history(inputs.orders))
    assert_same(df, sf001, registry.NEW_BUYERS_DAILY_SQL)


def test_event_rollup(inputs, sf001):
    import datetime as dt

    today = inputs.events.agg({"event_date": "max"}).first()[0] + dt.timedelta(days=1)
    assert_same(events.event_rollup(inputs.events, today), sf001, events.EVENT_ROLLUP_SQL)


def test_buyer_mix_daily(inputs, sf001):
    assert_same(reports.buyer_mix_daily(inputs.orders, inputs.economics), sf001, reports.BUYER_MIX_DAILY_SQL)


def test_mart_input_checks(inputs, sf001):
    df = checks.mart_input_checks(inputs.events, inputs.orders, inputs.economics, inputs.first_seen)
    assert_same(df, sf001, checks.MART_INPUT_CHECKS_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (delivery.daily_mart_job, mart.DAILY_MART_SQL),
        (delivery.daily_mart_user_launch_job, mart.DAILY_MART_USER_LAUNCH_SQL),
        (delivery.store_mart_job, mart.STORE_MART_SQL),
        (delivery.lookback_refresh_job, mart.LOOKBACK_REFRESH_SQL),
    ],
)
def test_marts(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


# --- Supplier reports -----------------------------------------------------------


@pytest.mark.parametrize(
    "job,sql",
    [
        (SP.extract_job, S.SUPPLIER_EXTRACT_SQL),
        (SP.report_names_job, S.SUPPLIER_REPORT_NAMES_SQL),
        (SP.row_profile_job, S.SUPPLIER_ROW_PROFILE_SQL),
        (SP.smallest_suppliers_job, S.SMALLEST_SUPPLIERS_SQL),
        (SP.pivot_job, S.SUPPLIER_PIVOT_SQL),
    ],
)
def test_supplier_queries(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


# --- Labelling and rate-model queries -------------------------------------------


@pytest.mark.parametrize(
    "job,sql",
    [
        (LP.taxonomy_job, LBL.TAXONOMY_SQL),
        (LP.top_labels_job, LBL.TOP_LABELS_SQL),
        (LP.tag_vocabulary_job, LBL.TAG_VOCABULARY_SQL),
        (LP.few_shot_examples_job, LBL.FEW_SHOT_EXAMPLES_SQL),
        (LP.review_lines_clean_job, RV.REVIEW_LINES_CLEAN_SQL),
        (RP.token_counts_job, RT.TOKEN_COUNTS_SQL),
    ],
)
def test_label_and_token_queries(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_approximate_users_within_five_percent(inputs, sf001):
    exact = {
        (r["event_date"], r["service_name"]): r["n"]
        for r in eligibility.eligible_events(inputs.events).groupBy("event_date", "service_name").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    est = {(r["event_date"], r["service_name"]): r["users_est"] for r in funnel.approx_daily_users(inputs.events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = {
        (r["event_date"], r["event_name"]): r["n"]
        for r in eligibility.eligible_events(inputs.events).groupBy("event_date", "event_name").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    est = {(r["event_date"], r["event_name"]): r["users_est"] for r in funnel.approx_funnel_reach(inputs.events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
