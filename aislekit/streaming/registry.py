"""The first-order registry kept current from arriving orders.

Each batch of orders leaves its own first orders as changes under
``<path>/changes``. Merging changes is the same in any order and any number of
times: the earliest day of a key wins, and the order ids given for that day
are united. ``compact_first_orders`` folds the changes into a snapshot, so
that reads take the newest snapshot and only the changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from aislekit.functions.rules import sorted_distinct_elements
from aislekit.operators.eligibility import order_rules
from aislekit.operators.registry import REGISTRY_COLUMNS, REGISTRY_KEYS, REGISTRY_SCHEMA, first_orders
from aislekit.streaming.upsert import write_changes

CHANGES_SCHEMA = StructType([*REGISTRY_SCHEMA.fields]).add("batch_id", LongType())


def write_first_orders(orders: DataFrame, batch_id: int, path: str) -> None:
    """Store the first orders of one batch; a replayed batch replaces its own."""
    write_changes(first_orders(order_rules(orders)), batch_id, f"{path}/changes")


def merge_first_orders(rows: DataFrame) -> DataFrame:
    """One row per key: its earliest day and all order ids given for that day."""
    per_day = rows.groupBy(*REGISTRY_KEYS, "first_order_dt").agg(sorted_distinct_elements("first_order_id_arr").alias("ids"))
    merged = per_day.groupBy(*REGISTRY_KEYS).agg(
        F.min_by("ids", "first_order_dt").alias("first_order_id_arr"), F.min("first_order_dt").alias("first_order_dt")
    )
    return merged.select(*REGISTRY_COLUMNS)


def last_folded(spark: SparkSession, path: str) -> int | None:
    """The last batch in the newest complete snapshot. A snapshot without its
    success marker is unfinished and doesn't count."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots/through=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=None)


def read_first_orders(spark: SparkSession, path: str) -> DataFrame:
    """The registry as of the last batch."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{path}/changes")
    folded = last_folded(spark, path)
    if folded is None:
        return merge_first_orders(changes)
    snapshot = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{path}/snapshots/through={folded}")
    later = changes.where(F.col("batch_id") > folded)
    return merge_first_orders(snapshot.select(*REGISTRY_COLUMNS).union(later.select(*REGISTRY_COLUMNS)))


def compact_first_orders(spark: SparkSession, path: str) -> None:
    """Fold all changes so far into a new snapshot. Running it again without
    new changes does nothing; after a stop halfway it starts the snapshot anew.
    Earlier snapshots stay for readers that still use them."""
    last = spark.read.schema(CHANGES_SCHEMA).parquet(f"{path}/changes").agg(F.max("batch_id")).first()[0]
    if last is not None and last != last_folded(spark, path):
        read_first_orders(spark, path).write.mode("overwrite").parquet(f"{path}/snapshots/through={last}")
