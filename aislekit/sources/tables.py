"""Readers for the raw input tables.

Every table lives as Parquet under a base folder, one ``<name>.parquet`` path
per table. Readers only select and filter; Catalyst pushes the column list
and the date predicates down into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.rules import between_days, utc_midnight


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class MartInputs:
    """The raw tables the delivery mart reads."""

    orders: DataFrame
    economics: DataFrame
    events: DataFrame
    first_seen: DataFrame
    blocked_users: DataFrame
    stores: DataFrame
    launches: DataFrame | None = None  # events that tell who launched the app, where not ``events`` themselves

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> "MartInputs":
        return cls(
            orders=read_table(spark, base, "delivery_orders"),
            economics=read_table(spark, base, "order_economics"),
            events=read_table(spark, base, "app_events"),
            first_seen=read_table(spark, base, "first_seen"),
            blocked_users=read_table(spark, base, "blocked_users"),
            stores=read_table(spark, base, "stores"),
        )

    def loaded_before(self, today: dt.date) -> "MartInputs":
        """Only the event and order rows that had arrived by 00:00 UTC of
        ``today``; economics, users and stores are seen whole."""
        cutoff = F.lit(utc_midnight(today))
        return replace(
            self,
            orders=self.orders.where(F.col("load_ts") < cutoff),
            events=self.events.where(F.col("load_ts") < cutoff),
        )

    def days(self, lo: dt.date, hi: dt.date) -> "MartInputs":
        """Restrict the day-partitioned facts to [lo, hi] at scan time."""
        return replace(
            self,
            orders=self.orders.where(between_days("created_dt", lo, hi)),
            economics=self.economics.where(between_days("create_date", lo, hi)),
            events=self.events.where(between_days("event_date", lo, hi)),
            launches=None if self.launches is None else self.launches.where(between_days("event_date", lo, hi)),
        )


def event_day_span(events: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last event day (a two-value aggregate over one column)."""
    row = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    return row["lo"], row["hi"]


def order_day_max(orders: DataFrame) -> dt.date:
    return orders.agg(F.max("created_dt").alias("hi")).first()["hi"]
