"""Analyses of buyers, tests and tracking, against DuckDB and small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aislekit.operators import cohorts, experiments, tracking
from aislekit.operators.versions import compare_versions
from aislekit.plans import delivery, queries
from aislekit.sources.tables import MartInputs
from oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_analyses_equal_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(queries.ab_test_readout_job(spark, base), base, experiments.AB_TEST_READOUT_SQL)
    assert_same(queries.purchase_tracking_job(spark, base), base, tracking.PURCHASE_TRACKING_SQL)
    retention = queries.buyer_retention_job(spark, base)
    assert_same(retention, base, cohorts.BUYER_RETENTION_SQL)
    assert retention.where("week_no = 0 and n_active <> n_new").count() == 0


def test_compare_versions(spark):
    d = dt.date(2024, 3, 1)
    schema = "event_date date, user string, n int, tags array<string>"
    old = [(d, "same", 1, ["a", "b", "b"]), (d, None, 0, []), (d, "old", 1, None), (d, "twice", 1, None), (d, "twice", 2, None)]
    new = [(d, "same", 1, ["b", "a", "b"]), (d, None, None, None), (d, "twice", 1, None), (d + dt.timedelta(1), "new", 1, None)]
    got = {(r.event_date == d, r.measure): r.n for r in compare_versions(*(spark.createDataFrame(x, schema) for x in (old, new)), ["event_date", "user"]).collect()}
    first = {"old_rows": 5, "new_rows": 3, "only_old": 1, "only_new": 0, "repeated": 1, "n": 1, "tags": 1}
    second = {"old_rows": 0, "new_rows": 1, "only_old": 0, "only_new": 1, "repeated": 0, "n": 0, "tags": 0}
    assert got == {(True, k): v for k, v in first.items()} | {(False, k): v for k, v in second.items()}


def test_mart_versions_differ_in_the_launch_flag_only(spark, sf0001, scratch):
    rows = delivery.mart_version_compare_job(spark, sf0001, out=scratch).collect()
    assert len({r.measure for r in rows}) == 37
    assert {r.measure for r in rows if r.n and not r.measure.endswith("_rows")} <= {"app_launch_flg", "repeated"}


def test_launches_from_another_copy_of_the_events(spark, sf0001, scratch):
    inputs = MartInputs.from_folder(spark, sf0001)
    days = delivery.day_span(inputs)
    run = lambda live, name: delivery.archive_backfill(spark, inputs, live, delivery.MartTables(f"{scratch}/{name}"), *days)
    both = run(inputs.events, "same")
    assert spark_rows(both) == spark_rows(delivery.daily_mart_user_launch_job(spark, sf0001, out=f"{scratch}/plain"))
    none = run(inputs.events.limit(0), "none")
    assert none.where("app_launch_flg <> 0").count() == 0
    assert spark_rows(none.drop("app_launch_flg")) == spark_rows(both.drop("app_launch_flg"))


def test_money_by_store_adds_up(spark, sf0001, scratch):
    mart = delivery.store_mart_money_by_store_job(spark, sf0001, out=scratch)
    inputs = MartInputs.from_folder(spark, sf0001)
    users = inputs.first_seen.groupBy("user_id").count().where("count > 1").select("user_id")
    from aislekit.operators.eligibility import mapped_orders
    from aislekit.operators.mart import dark_store_ids
    from aislekit.operators.orders import order_groups

    orders = mapped_orders(inputs.orders).join(dark_store_ids(inputs.stores), "store_id", "left_semi")
    want = order_groups(orders, inputs.economics, ("store_id",))
    total = lambda df: spark_rows(df.join(users, "user_id", "left_anti").groupBy("event_date", "store_id").agg(F.sum("money_paid").alias("m")).where("m <> 0"))
    assert total(mart) == total(want)
