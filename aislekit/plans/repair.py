"""Bring rows that came too late for the daily refresh into the written tables.

The scheduled refresh sees a day's rows only while the day is among its last
few. The repair finds the orders and events that arrived after that, and
works on what they can change:

1. the registry rows of the late orders' keys, merged with those orders, so
   that no order history is read again;
2. the mart rows of users on days on which they have late rows, built anew;
3. the first-order columns of the same keys' other mart rows.

Only days whose rows really change are written. Everything is derived from the
late rows and the tables as they stand, so a repair that was stopped is
continued by running it again, and a second repair finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.rules import utc_date, utc_midnight
from aislekit.operators import mart as M
from aislekit.operators.eligibility import eligible_events, mapped_events, mapped_orders
from aislekit.operators.joins import join_small, small_side
from aislekit.operators.registry import REGISTRY_COLUMNS, REGISTRY_KEYS, merged_first_orders
from aislekit.plans.delivery import MartTables, read_mart, read_registry
from aislekit.session import new_run_dir
from aislekit.sources.sinks import replace_partitions
from aislekit.sources.tables import MartInputs

LOOKBACK = 6  # days for which the scheduled refresh still sees a day's late rows


def came_late(day: str, lookback: int = LOOKBACK) -> Column:
    """True for rows loaded when the refresh no longer covered their day."""
    return utc_date("load_ts") >= F.date_add(day, lookback)


def late_rows(inputs: MartInputs, lookback: int = LOOKBACK, loaded_from: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Late orders and events, optionally only those loaded since a day."""
    recent = F.lit(True) if loaded_from is None else F.col("load_ts") >= F.lit(utc_midnight(loaded_from))
    return inputs.orders.where(came_late("created_dt", lookback) & recent), inputs.events.where(came_late("event_date", lookback) & recent)


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _days(df: DataFrame, column: str = "event_date") -> list[dt.date]:
    return [r[0] for r in df.select(column).distinct().collect()]


def repair_registry(spark: SparkSession, late_orders: DataFrame, tables: MartTables, work: str) -> None:
    """Merge late orders into the registry, rewriting only days that change."""
    registry = read_registry(spark, tables)
    keys = late_orders.select(*REGISTRY_KEYS).distinct()
    known = join_small(registry, keys, list(REGISTRY_KEYS), "left_semi").select(*REGISTRY_COLUMNS)
    merged = merged_first_orders(known, late_orders)
    moved = merged.exceptAll(known).withColumn("new", F.lit(True)).union(known.exceptAll(merged).withColumn("new", F.lit(False)))
    moved = _kept(moved, f"{work}/registry-changes")
    days = _days(moved, "first_order_dt")
    if days:
        gone = moved.where("not new").drop("new", "first_order_id_arr")
        stays = join_small(registry.where(F.col("first_order_dt").isin(days)), gone, [*REGISTRY_KEYS, "first_order_dt"], "left_anti")
        rows = stays.select(*REGISTRY_COLUMNS).union(moved.where("new").select(*REGISTRY_COLUMNS))
        replace_partitions(rows, tables.registry, "first_order_dt", days)


def _totals(rows: DataFrame, suffix: str) -> DataFrame:
    money = F.sum("money_paid").cast("decimal(28,3)")
    return rows.groupBy("event_date").agg(F.count("*").alias(f"rows_{suffix}"), money.alias(f"money_{suffix}"))


def late_data_repair(
    spark: SparkSession,
    inputs: MartInputs,
    tables: MartTables,
    lookback: int = LOOKBACK,
    loaded_from: dt.date | None = None,
) -> DataFrame:
    """Repair the registry and the daily mart under ``tables``; returns one row
    per mart day that changed: its late orders and events, and its number of
    rows and money before and after."""
    work = new_run_dir(spark, "late_data_repair")
    late_orders, late_events = late_rows(inputs, lookback, loaded_from)
    orders = _kept(mapped_orders(late_orders).select("order_id", "event_date", *REGISTRY_KEYS), f"{work}/late-orders")
    repair_registry(spark, orders, tables, work)

    pair = ["event_date", "user_id"]
    touched = _kept(orders.select(*pair).union(mapped_events(late_events).select(*pair)).distinct(), f"{work}/touched")
    days = _days(touched)
    pairs = small_side(touched)
    mart = read_mart(spark, tables.daily_mart)
    registry = read_registry(spark, tables)

    of_pairs = lambda df, day: df.where(F.col(day).isin(days)).join(pairs.withColumnRenamed("event_date", day), [day, "user_id"], "left_semi")
    part = replace(inputs, orders=of_pairs(inputs.orders, "created_dt"), events=of_pairs(inputs.events, "event_date"))
    economics = inputs.economics.where(F.col("create_date").isin(days))
    anew = M.mart_rows(part.orders, economics, part.events, registry, inputs.first_seen, inputs.blocked_users)

    keys = small_side(orders.select(*REGISTRY_KEYS).distinct())
    others = mart.join(pairs, pair, "left_anti").join(keys, list(REGISTRY_KEYS), "left_semi")
    patched = M.with_first_orders(others, registry).select(*mart.columns)
    now = _kept(anew.select(*mart.columns).union(patched), f"{work}/mart-now")
    before = mart.join(pairs, pair, "left_semi").unionByName(others)
    changes = now.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1))).groupBy(*mart.columns).agg(F.sum("n").alias("n"))
    changed = sorted(_days(changes.where("n <> 0")))

    in_changed = F.col("event_date").isin(changed) if changed else F.lit(False)
    was = _kept(_totals(mart.where(in_changed), "before"), f"{work}/before")
    if changed:
        same = mart.where(in_changed).join(pairs, pair, "left_anti").join(keys, list(REGISTRY_KEYS), "left_anti")
        replace_partitions(same.unionByName(now.where(in_changed)), tables.daily_mart, "event_date", changed, sort_within=M.MART_SORT)

    report = _totals(read_mart(spark, tables.daily_mart).where(in_changed), "after").join(was, "event_date", "full")
    for name, rows in (("late_orders", orders), ("late_events", eligible_events(late_events))):
        report = report.join(rows.groupBy("event_date").agg(F.count("*").alias(name)), "event_date", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("late_orders", "late_events", "rows_before", "rows_after")]
    money = [F.coalesce(c, F.lit(0)).cast("decimal(28,3)").alias(c) for c in ("money_before", "money_after")]
    return _kept(report.select("event_date", *counts, *money), f"{work}/report")
