"""Labelling newly dropped review files as they arrive.

The inbox folder is read as a file stream (oldest files first). Each
micro-batch is cleaned, labelled from the persisted replies with the
advanced preset, and appended to the labelled and failed outputs; both
outputs are written per batch id, so a replayed batch replaces its own
rows and a restart neither relabels nor skips a file.

``store_replies`` keeps the replies in buckets by review, so that a
micro-batch shuffles only its own reviews to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from aislekit.operators.labels import Taxonomy
from aislekit.plans.labelling import LABEL_REVIEW_COLUMNS, label_from_replies
from aislekit.sources.reviews import review_lines_clean
from aislekit.streaming.delivery import read_feed, run_available
from aislekit.streaming.upsert import write_changes

LABEL_OUTPUT_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("text", StringType()),
        StructField("status", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("attempts", IntegerType()),
        StructField("error", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def store_replies(spark: SparkSession, replies: DataFrame, path: str, buckets: int = 32) -> DataFrame:
    """Write the model replies once, in buckets by review, and read them back."""
    # Only tables have buckets. The table is dropped again; its files stay.
    name = f"replies_{uuid.uuid4().hex}"
    rows = replies.select("review_id", "attempt", "reply").repartition(buckets, "review_id")
    rows.write.mode("overwrite").bucketBy(buckets, "review_id").sortBy("review_id").option("path", path).format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def label_batch(batch: DataFrame, replies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Labels of a micro-batch of review lines."""
    # Merge joins: broadcasts would bring every batch's reviews and labels to the driver.
    reviews = review_lines_clean(batch).hint("merge")
    own = replies.join(reviews.select("review_id"), "review_id", "left_semi")
    return label_from_replies(reviews, own, taxonomy).select(*LABEL_REVIEW_COLUMNS)


def run_label_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    replies: DataFrame,
    taxonomy: Taxonomy,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    lines = read_feed(spark, inbox, schema, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        result = label_batch(batch, replies, taxonomy)
        result.persist()
        rows = result.hint("rebalance")  # else each bucket becomes a file
        try:
            write_changes(rows.where(F.col("status") == "labelled"), batch_id, f"{out}/labelled")
            write_changes(rows.where(F.col("status") == "failed"), batch_id, f"{out}/failed")
        finally:
            result.unpersist()

    run_available(lines.writeStream.foreachBatch(sink), checkpoint)


def read_labels(spark: SparkSession, out: str) -> DataFrame:
    labelled = spark.read.schema(LABEL_OUTPUT_SCHEMA).parquet(f"{out}/labelled")
    failed = spark.read.schema(LABEL_OUTPUT_SCHEMA).parquet(f"{out}/failed")
    return labelled.unionByName(failed).select(*LABEL_REVIEW_COLUMNS)
