"""Rate samples from a CSV export, the form the model notebook reads.

The export may start with an unnamed row-index column (as written by a
pandas ``to_csv``); it is dropped. Types are declared, not inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from aislekit.sources.supplier_files import CSV_READ_OPTIONS

SAMPLE_SCHEMA = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("glyph_ids", StringType()),
        StructField("ability_id", IntegerType()),
        StructField("character_id", IntegerType()),
        StructField("class_id", IntegerType()),
        StructField("win_rate", DoubleType()),
    ]
)


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Samples with the declared types; a leading index column is dropped.
    The header must name the sample columns in order (after the index)."""
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    fields = list(SAMPLE_SCHEMA.fields)
    if header and header[0] not in SAMPLE_SCHEMA.names:
        fields = [StructField("_row_index", StringType())] + fields
        header = header[1:]
    if header != SAMPLE_SCHEMA.names:
        raise ValueError(f"unexpected sample columns {header}")
    df = spark.read.schema(StructType(fields)).options(**CSV_READ_OPTIONS).option("enforceSchema", "true").csv(path)
    return df.select(*SAMPLE_SCHEMA.names)
