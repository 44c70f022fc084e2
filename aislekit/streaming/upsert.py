"""Output of micro-batches, one folder per batch id, so that a replayed batch
replaces its own rows and a restart neither loses nor repeats any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_changes(batch: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows under ``path``, in folders of ``partition_by`` and the batch id."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )
