"""Supplier report files: the per-supplier CSV export, reading it back for
reconciliation, and CSV ingest of the sales table with a declared schema.

The export shuffles the extract once by report name and writes it
partitioned by that name, so each report lands in one folder holding one
file. Spark escapes '/', quotes and other special characters in partition
folder names and restores them on read, so every name maps to exactly one
folder. ``files_per_report`` > 1 salts a report over several files in its
folder, for suppliers too large for one writer task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from aislekit.operators.joins import join_small, small_side
from aislekit.operators.suppliers import EXTRACT_COLUMNS

# Faithful CSV: quotes doubled inside quoted fields, white space kept, null
# as an empty unquoted field, '' as "", multi-line values allowed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# Reading: the parser hands back ``nullValue`` for an empty unquoted field and
# ``emptyValue`` for "", and Spark nulls anything equal to ``nullValue``; a
# character that never occurs in the files keeps the two apart.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

_TYPES = {
    "calc_dt": DateType(),
    "year_id": IntegerType(),
    "supplier_id": LongType(),
    "art_id": LongType(),
    "is_promo": IntegerType(),
    "quantity": DecimalType(18, 3),
    "cost_with_vat": DecimalType(18, 3),
    "cost_without_vat": DecimalType(18, 3),
}


def _schema(columns) -> StructType:
    return StructType([StructField(c, _TYPES.get(c, StringType())) for c in columns])


EXTRACT_SCHEMA = _schema(EXTRACT_COLUMNS)

SALES_COLUMNS = (
    "calc_dt",
    "year_id",
    "month_id",
    "week_id",
    "branch",
    "city",
    "format",
    "group_l0",
    "group_l1",
    "group_l2",
    "vendor",
    "supplier_id",
    "supplier_code",
    "supplier_name",
    "art_name",
    "art_code",
    "is_promo",
    "quantity",
    "cost_with_vat",
    "cost_without_vat",
    "art_id",
)
SALES_SCHEMA = _schema(SALES_COLUMNS)


# Characters Spark escapes (as %XX) in partition folder names.
_ESCAPED = r'[\x00-\x1F"#%\'*/:=?\\\x7F{\[\]^]'
PARTITION_PREFIX = "report_name="
MAX_NAME_BYTES = 255  # file-name limit of common file systems
SHORT_PREFIX_CHARS = 48


def report_folders(names: DataFrame) -> DataFrame:
    """``supplier_id, report_name, folder`` with a folder of its own for every
    supplier: the report name where its escaped form fits in a file name and
    no other supplier has it, else its first characters, '~' and a hash of
    name and supplier."""
    name = F.col("report_name")
    escaped_bytes = F.octet_length(F.regexp_replace(name, _ESCAPED, "xxx"))
    own = F.count(F.lit(1)).over(Window.partitionBy("report_name")) == 1
    short = F.concat(F.substring(name, 1, SHORT_PREFIX_CHARS), F.lit("~"), F.substring(F.sha2(F.concat_ws("\n", "supplier_id", name), 256), 1, 16))
    folder = F.when(F.col("own") & (escaped_bytes + len(PARTITION_PREFIX) <= MAX_NAME_BYTES), name).otherwise(short)
    return names.withColumn("own", own).select("supplier_id", "report_name", folder.alias("folder"))


def export_per_supplier(
    extract: DataFrame,
    names: DataFrame,
    path: str,
    manifest_path: str,
    files_per_report: int = 1,
) -> DataFrame:
    """Write each supplier's rows under a folder of its own, and the manifest
    (supplier, report name, folder, rows, cost sum) as a Parquet table at
    ``manifest_path``; returns the manifest as written. The manifest's sums
    come from a second scan of two columns, so no rows are kept between."""
    named = small_side(report_folders(names))
    rows = extract.join(named, "supplier_id")
    keys = [F.col("folder")]
    if files_per_report > 1:
        rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*EXTRACT_COLUMNS), F.lit(files_per_report)))
        keys.append(F.col("_salt"))
    # An explicit partition count keeps adaptive execution from merging
    # the export into a few tasks that would then write every report
    # folder one after another.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartition(parts, *keys)
        .select(*EXTRACT_COLUMNS, F.col("folder").alias("report_name"))
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("report_name")
        .csv(path)
    )
    sums = extract.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("cost_with_vat").alias("cost_with_vat"))
    sums.join(named, "supplier_id").write.mode("overwrite").parquet(manifest_path)
    return extract.sparkSession.read.parquet(manifest_path)


def read_export(spark: SparkSession, path: str, manifest: DataFrame | None = None) -> DataFrame:
    """The exported rows with their report name: the folder name, mapped
    back through the manifest for shortened folders."""
    schema = StructType(list(EXTRACT_SCHEMA.fields) + [StructField("report_name", StringType())])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if manifest is None:
        return rows
    folders = manifest.select("folder", F.col("report_name").alias("_name")).distinct()
    mapped = join_small(rows.withColumnRenamed("report_name", "folder"), folders, "folder", "left")
    return mapped.withColumn("report_name", F.coalesce("_name", "folder")).drop("_name", "folder")


def reconcile_export(extract: DataFrame, names: DataFrame, exported: DataFrame) -> DataFrame:
    """Rows and cost per report in the extract and in the files, with a status
    per report: 'missing' (no folder), 'unexpected' (no source rows), 'ok' or
    'mismatch'. Rows are summed per supplier before they meet their names."""
    per_supplier = extract.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), F.sum("cost_with_vat").alias("cost"))
    src = per_supplier.join(names.select("supplier_id", "report_name"), "supplier_id").groupBy("report_name").agg(
        F.sum("n").alias("source_rows"), F.sum("cost").cast("decimal(28,3)").alias("source_cost")
    )
    got = exported.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("file_rows"), F.sum("cost_with_vat").alias("file_cost")
    )
    j = src.join(got, "report_name", "full")
    status = (
        F.when(F.col("file_rows").isNull(), F.lit("missing"))
        .when(F.col("source_rows").isNull(), F.lit("unexpected"))
        .when((F.col("source_rows") == F.col("file_rows")) & (F.col("source_cost") == F.col("file_cost")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("report_name", "source_rows", "file_rows", "source_cost", "file_cost", status.alias("status"))


def write_sales_csv(sales: DataFrame, path: str) -> None:
    """The sales table as UTF-8 CSV files with a header (columns in
    ``SALES_COLUMNS`` order)."""
    sales.select(*SALES_COLUMNS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales rows from CSV with the declared schema; the header must name
    the columns in the declared order."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_extract_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A warehouse query read over JDBC in ``num_partitions`` parallel range
    reads on a numeric column; filters on the result are pushed to the
    database where the dialect allows."""
    return spark.read.jdbc(
        url,
        f"({query}) extract",
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
