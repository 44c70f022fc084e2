"""Continuous versions of the delivery jobs.

* ``event_rollup_stream``: the daily event rollup from the event feed.
  Repeated events are dropped within the watermark, days are event-time
  windows, and append mode emits each (day, user, service) once, when the
  watermark (latest event time minus the allowed lateness) passes the end
  of its day.
* ``run_order_rollup``: money per order group. Each micro-batch stores its
  eligible orders by day and recomputes only the days it touched, however
  late its orders are.
* ``run_first_orders``: the first-order registry, as changes per micro-batch
  that ``streaming.registry`` merges.

All three keep their progress in a checkpoint folder, so a restarted query
resumes without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislekit.functions.rules import utc_date
from aislekit.operators.eligibility import order_rules
from aislekit.operators.orders import ORDER_ROLLUP_COLUMNS, order_groups
from aislekit.streaming.registry import write_first_orders
from aislekit.streaming.upsert import write_changes

DEFAULT_LATENESS = "10 days"


def read_feed(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start a query over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- Event rollup -----------------------------------------------------------------


def event_rollup_stream(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    deduped = events.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    days = deduped.groupBy(F.window("event_ts", "1 day").alias("day"), "user_id", "service_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.collect_set("event_name").alias("names"),
    )
    return days.select(
        utc_date(F.col("day.start")).alias("event_date"),
        "user_id",
        "service_name",
        "event_count",
        F.sort_array("names").alias("events"),
    )


def run_event_rollup(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str, lateness: str = DEFAULT_LATENESS) -> None:
    """Process everything available in ``feed``, appending closed days to ``out``."""
    rollup = event_rollup_stream(read_feed(spark, feed, schema), lateness)
    run_available(rollup.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# --- Order rollup -----------------------------------------------------------------


def update_order_rollup(spark: SparkSession, orders: DataFrame, batch_id: int, economics: DataFrame, out: str) -> None:
    """Add a batch of orders to ``out/orders`` and replace the days it touched
    in ``out/rollup``. Copies of an order count once, also from other batches."""
    eligible = order_rules(orders)
    write_changes(eligible, batch_id, f"{out}/orders", ("event_date",))
    stored = spark.read.schema(eligible.schema.add("batch_id", "long")).parquet(f"{out}/orders")
    days = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
    if not days:
        return
    known = [d for d in days if d is not None]
    touched = F.col("event_date").isin(known)
    if None in days:
        touched = touched | F.col("event_date").isNull()
    mapped = stored.where(touched).dropDuplicates(["event_date", "order_id"])
    groups = order_groups(mapped, economics.where(F.col("create_date").isin(known))).select(*ORDER_ROLLUP_COLUMNS)
    (
        groups.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(f"{out}/rollup")
    )


def run_order_rollup(spark: SparkSession, feed: str, schema: StructType, economics: DataFrame, out: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        update_order_rollup(spark, batch, batch_id, economics, out)

    run_available(read_feed(spark, feed, schema).writeStream.foreachBatch(sink), checkpoint)


def read_order_rollup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rollup").select(*ORDER_ROLLUP_COLUMNS)


# --- First-order registry ---------------------------------------------------------


def run_first_orders(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_first_orders(batch, batch_id, out)

    run_available(read_feed(spark, feed, schema).writeStream.foreachBatch(sink), checkpoint)
