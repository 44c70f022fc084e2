"""A folder per supplier with its monthly report: the data and a summary.

``<path>/supplier=<id>/kind=data`` holds the supplier's rows of the extract,
``kind=summary`` beside it the sums by product group and week, each as one CSV
file with a header. Both are written by one job that replaces exactly the
folders of the suppliers it covers, so they always belong to the same run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from aislekit.functions.rules import first_match
from aislekit.operators.suppliers import EXTRACT_COLUMNS, supplier_pivot
from aislekit.sources.supplier_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, EXTRACT_SCHEMA

MONEY = DecimalType(28, 3)
_SUMMARY_TYPES = {"supplier_id": LongType(), "is_promo": LongType(), "quantity": MONEY, "cost_with_vat": MONEY, "cost_without_vat": MONEY, "n_articles": LongType()}
SUMMARY_COLUMNS = ("supplier_id", "group_l1", "week_id", "is_promo", "quantity", "cost_with_vat", "cost_without_vat", "n_articles")
SCHEMAS = {
    "data": EXTRACT_SCHEMA,
    "summary": StructType([StructField(c, _SUMMARY_TYPES.get(c, StringType())) for c in SUMMARY_COLUMNS]),
}


def _csv_lines(rows: DataFrame, kind: str, columns: Sequence[str]) -> DataFrame:
    """``supplier, kind, is_row, line``: the rows as lines of their supplier's file."""
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "multiLine", "encoding")}
    line = F.to_csv(F.struct(*columns), options).alias("line")
    return rows.select(F.col("supplier_id").alias("supplier"), F.lit(kind).alias("kind"), F.lit(True).alias("is_row"), line)


def _headers(extract: DataFrame) -> DataFrame:
    """The first line of each supplier's files."""
    files = {"data": EXTRACT_COLUMNS, "summary": SUMMARY_COLUMNS}
    lines = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(False).alias("is_row"), F.lit(",".join(c)).alias("line")) for k, c in files.items()])
    return extract.select(F.col("supplier_id").alias("supplier")).distinct().select("supplier", F.inline(lines))


def write_reports(extract: DataFrame, path: str) -> None:
    """Write data and summary of every supplier in the extract, replacing
    theirs and leaving other suppliers' folders as they are."""
    summary = _csv_lines(supplier_pivot(extract), "summary", SUMMARY_COLUMNS)
    lines = _headers(extract).union(_csv_lines(extract, "data", EXTRACT_COLUMNS)).union(summary)
    # A set number of tasks, so that adaptive execution doesn't leave all files to a few.
    parts = int(extract.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(parts, "supplier", "kind").sortWithinPartitions("supplier", "kind", "is_row")
    writer = lines.select("line", "supplier", "kind").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("supplier", "kind").text(path)


def read_reports(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """All suppliers' rows of one kind of file, as they stand in the folders."""
    schema = StructType([*SCHEMAS[kind].fields, StructField("supplier", LongType()), StructField("kind", StringType())])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path).where(F.col("kind") == kind).drop("kind")


def _sums(rows: DataFrame, supplier: str, name: str) -> DataFrame:
    return rows.groupBy(F.col(supplier).alias("supplier_id")).agg(
        F.count("*").alias(f"{name}_rows"), F.sum("cost_with_vat").cast(MONEY).alias(f"{name}_cost")
    )


def check_reports(extract: DataFrame, path: str) -> DataFrame:
    """The written files against the extract, one row per supplier in it."""
    spark = extract.sparkSession
    found = _sums(extract, "supplier_id", "source")
    for kind, name in (("data", "file"), ("summary", "summary")):
        found = found.join(_sums(read_reports(spark, path, kind), "supplier", name), "supplier_id", "left")
    same = (F.col("source_rows") == F.col("file_rows")) & (F.col("source_cost") == F.col("file_cost")) & (F.col("source_cost") == F.col("summary_cost"))
    columns = ("supplier_id", "source_rows", "file_rows", "source_cost", "file_cost", "summary_cost")
    return found.select(*columns, first_match([(same, "ok")], "mismatch").alias("status"))


def resend_reports(extract: DataFrame, path: str, checked: str) -> DataFrame:
    """Write only the reports that are missing or whose data file differs from
    the extract in any row; returns what was found per supplier, kept in
    ``checked``: rows and cost before and after, and a status."""
    spark = extract.sparkSession
    files = read_reports(spark, path, "data")
    stacked = extract.withColumn("n", F.lit(1)).unionByName(files.drop("supplier").withColumn("n", F.lit(-1)))
    outdated = stacked.groupBy(*EXTRACT_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0").select("supplier_id").distinct().withColumn("outdated", F.lit(True))
    found = _sums(extract, "supplier_id", "after").join(_sums(files, "supplier", "before"), "supplier_id", "left").join(outdated, "supplier_id", "left")
    status = first_match([(F.col("before_rows").isNull(), "new"), (F.col("outdated"), "resent")], "unchanged")
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind)
    columns = [zero("before_rows", "bigint").alias("rows_before"), F.col("after_rows").alias("rows_after"), zero("before_cost", MONEY).alias("cost_before"), F.col("after_cost").alias("cost_after")]
    found.select("supplier_id", *columns, status.alias("status")).write.parquet(checked)
    result = spark.read.parquet(checked)
    write_reports(extract.join(result.where("status <> 'unchanged'").select("supplier_id"), "supplier_id", "left_semi"), path)
    return result
