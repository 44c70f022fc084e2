"""Input checks and load audits for the mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def _repeated(df: DataFrame, check: str, key) -> DataFrame:
    return (
        df.groupBy(key.alias("key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(check).alias("check"), "key", "n_rows")
    )


def mart_input_checks(
    events: DataFrame, orders: DataFrame, economics: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Keys that occur on more than one row where the mart assumes one:
    such repeats would repeat money (economics) or mart rows (first_seen)."""
    econ_key = F.concat_ws("|", F.date_format("create_date", "yyyy-MM-dd"), F.col("order_id"))
    return (
        _repeated(events, "event_repeated", F.col("event_id").cast("string"))
        .unionByName(_repeated(orders, "order_repeated", F.col("order_id")))
        .unionByName(_repeated(economics, "economics_repeated", econ_key))
        .unionByName(_repeated(first_seen, "first_seen_repeated", F.col("user_id")))
    )


def partition_audit(
    spark: SparkSession, table: DataFrame, days: Iterable[dt.date], part_col: str = "event_date"
) -> DataFrame:
    """Rows per requested day of a day-partitioned table (0 for absent days).

    The filter on the partition column prunes the scan to the requested
    folders; the counts come from a partial aggregation per day."""
    wanted = sorted(set(days))
    requested = spark.createDataFrame([(d,) for d in wanted], StructType([StructField(part_col, DateType())]))
    counts = (
        table.where(F.col(part_col).isin(*wanted))
        .groupBy(part_col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        requested.join(F.broadcast(counts), part_col, "left")
        .select(part_col, F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )


# Reference SQL (DuckDB) for the input uniqueness checks.
MART_INPUT_CHECKS_SQL = """
SELECT 'event_repeated' AS "check", CAST(event_id AS VARCHAR) AS key, count(*) AS n_rows
FROM app_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'order_repeated', order_id, count(*) FROM delivery_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'economics_repeated', strftime(create_date, '%Y-%m-%d') || '|' || order_id, count(*)
FROM order_economics GROUP BY create_date, order_id HAVING count(*) > 1
UNION ALL
SELECT 'first_seen_repeated', user_id, count(*) FROM first_seen GROUP BY user_id HAVING count(*) > 1
"""


def partition_audit_sql(mart_sql: str) -> str:
    """DuckDB SQL auditing a mart: every day of the event span, one day
    either side, rows per day."""
    return f"""
WITH m AS ({mart_sql}),
span AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM app_events),
days AS (SELECT CAST(unnest(range(span.lo - 1, span.hi + 2, INTERVAL 1 DAY)) AS DATE) AS event_date FROM span)
SELECT d.event_date, count(m.event_date) AS n_rows
FROM days d LEFT JOIN m ON m.event_date = d.event_date GROUP BY d.event_date
"""


def _daily_mart_sql() -> str:
    from aislekit.operators.mart import DAILY_MART_SQL

    return DAILY_MART_SQL


# Reference SQL (DuckDB) for the audit of the daily mart over the event span.
PARTITION_AUDIT_SQL = partition_audit_sql(_daily_mart_sql())
