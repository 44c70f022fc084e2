"""Writers for day-partitioned tables.

Partitioned writes go through an adaptive ``rebalance`` on the partition
column, so each day becomes a few files of the advisory partition size
instead of one small file per task and day, and a large day is split over
several tasks rather than landing on one.

``replace_partitions`` gives a rerun-safe load of a set of days: every
requested day ends up holding exactly the rows of this run, days outside
the set stay untouched, and a requested day that comes out empty is
cleared. Produced days are replaced by Spark's dynamic partition overwrite
in one job; the days actually produced are observed during that same job,
so no second pass over the data is needed to find the empty ones, which are
then overwritten with an empty file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _partition_folder(path: str, part_col: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/{part_col}={day.isoformat()}"


def replace_partitions(
    df: DataFrame,
    path: str,
    part_col: str,
    days: Iterable[dt.date],
    sort_within: Sequence[str] = (),
    fmt: str = "parquet",
    clustered: bool = False,
) -> list[dt.date]:
    """Write ``df`` partitioned by ``part_col``, replacing exactly ``days``.

    Rows of ``df`` outside ``days`` are a caller error and are rejected by a
    filter. Returns the requested days that came out empty (and were cleared).
    Rows that already lie together by day (``clustered``) aren't shuffled again.
    """
    days = sorted(set(days))
    df = df.where(F.col(part_col).isin(*days)) if days else df.limit(0)
    # Adaptive rebalance: rows of a day are clustered into a few files of the
    # advisory size, and a day too large for one task is split.
    if not clustered:
        df = df.hint("rebalance", part_col)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    seen = Observation(f"days_written_{part_col}")
    observed = df.observe(seen, F.collect_set(F.col(part_col)).alias("days"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .format(fmt)
        .save(path)
    )
    written = set(seen.get.get("days") or [])
    empty = [d for d in days if d not in written]
    if empty:
        blank = df.drop(part_col).limit(0)
        for day in empty:
            blank.write.mode("overwrite").format(fmt).save(_partition_folder(path, part_col, day))
    return empty


def overwrite_table(df: DataFrame, path: str, part_col: str | None = None, fmt: str = "parquet") -> None:
    """Replace a whole table (static overwrite)."""
    if part_col:
        df = df.hint("rebalance", part_col)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if part_col:
        writer = writer.partitionBy(part_col)
    writer.save(path)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Read a partitioned table back with a declared schema (partition column
    included), in the given column order."""
    return spark.read.schema(schema).format(fmt).load(path).select(*columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
