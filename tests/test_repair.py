"""Late rows brought into the registry and the mart."""

import glob
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aislekit.operators.mart import DAILY_MART_SQL
from aislekit.operators.registry import first_orders_history
from aislekit.plans import delivery
from aislekit.plans.repair import came_late, late_data_repair
from aislekit.sources.tables import MartInputs
from oracle import assert_same, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def repaired(request, spark, data_root, scratch):
    base = f"{data_root}/{request.param}"
    inputs = MartInputs.from_folder(spark, base)
    tables = delivery.MartTables(scratch)
    in_time = replace(inputs, orders=inputs.orders.where(~came_late("created_dt")), events=inputs.events.where(~came_late("event_date")))
    delivery.range_backfill(spark, in_time, tables, *delivery.day_span(inputs))
    before = files(tables)
    return base, inputs, tables, before, late_data_repair(spark, inputs, tables)


def files(tables):
    return {day: sorted(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{tables.daily_mart}/event_date=*")}


def test_repair_leaves_what_a_full_build_would(spark, repaired):
    base, inputs, tables, before, report = repaired
    assert spark_rows(delivery.read_registry(spark, tables)) == spark_rows(first_orders_history(inputs.orders))
    assert_same(delivery.read_mart(spark, tables.daily_mart), base, DAILY_MART_SQL)

    rows = report.collect()
    changed = {f"{tables.daily_mart}/event_date={r.event_date}" for r in rows}
    after = files(tables)
    assert changed and {day for day in after if after[day] != before.get(day)} == changed
    totals = delivery.read_mart(spark, tables.daily_mart).groupBy("event_date").agg(F.count("*").alias("n"), F.sum("money_paid").alias("m"))
    totals = {r.event_date: (r.n, r.m) for r in totals.collect()}
    assert all((r.rows_after, r.money_after) == totals[r.event_date] for r in rows)
    assert sum(r.late_orders + r.late_events for r in rows) > 0

    assert late_data_repair(spark, inputs, tables).count() == 0
    assert files(tables) == after


def test_a_stopped_repair_is_finished_by_the_next_one(spark, data_root, scratch, monkeypatch):
    inputs = MartInputs.from_folder(spark, f"{data_root}/sf0.001")
    tables = delivery.MartTables(scratch)
    in_time = replace(inputs, orders=inputs.orders.where(~came_late("created_dt")), events=inputs.events.where(~came_late("event_date")))
    delivery.range_backfill(spark, in_time, tables, *delivery.day_span(inputs))
    with monkeypatch.context() as m:
        m.setattr("aislekit.operators.mart.mart_rows", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # after the registry, before the mart
            late_data_repair(spark, inputs, tables)
    late_data_repair(spark, inputs, tables)
    assert_same(delivery.read_mart(spark, tables.daily_mart), f"{data_root}/sf0.001", DAILY_MART_SQL)
