"""Review inputs: dropped text files, JSON list files, and salvage of
labelled objects from a possibly malformed file.

Each whole-text reader keeps one file per row (a JSON document must be
parsed whole); files are read in parallel, one task per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions.replies import (
    BRACE_FREE_OBJECT,
    CATEGORY_KEY,
    SUBCATEGORY_KEY,
    TAGS_KEY,
    TEXT_KEY,
    key_path,
    strict_json,
)
from aislekit.functions.text import ustrip
from aislekit.sources.supplier_files import CSV_READ_OPTIONS

PARSED_BYTES = 16 << 20  # a whole JSON list up to this size always parses


def review_lines_clean(inbox: DataFrame) -> DataFrame:
    """One review per non-blank line of the dropped files, trimmed of
    Unicode white space; repeated texts stay separate reviews."""
    return (
        inbox.select("review_id", "file_name", "line_no", ustrip("line").alias("text"))
        .where(F.col("text") != "")
    )


def _with_places(scan: DataFrame) -> DataFrame:
    """A scan of text files with each row's file and its number there, from 1.

    Files are read in blocks; a block's rows follow each other in one task, so
    the rows of the blocks before it and the place in its own give the number.
    """
    placed = scan.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(blocks, ["file_name", "block"]).withColumn("line_no", F.col("place") + F.col("shift")).drop("block", "place", "shift")


def _review_id() -> Column:
    """An id that stays the same while the line stays where it is."""
    return F.xxhash64("file_name", "line_no")


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain UTF-8 text files, one review per non-blank line: ``review_id,
    file_name, line_no, text``."""
    lines = _with_places(spark.read.text(path)).withColumn("review_id", _review_id())
    return review_lines_clean(lines.withColumnRenamed("value", "line"))


def read_review_column(spark: SparkSession, path: str, text_col: str, id_col: str | None = None) -> DataFrame:
    """Reviews from one column of CSV files with a header, one per non-blank
    value: ``review_id, file_name, line_no, text``. ``line_no`` counts records.
    Without an ``id_col``, ids are made from file and record number."""
    rows = _with_places(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    review_id = F.col(f"`{id_col}`").cast("bigint") if id_col else _review_id()
    return review_lines_clean(rows.select(review_id.alias("review_id"), "file_name", "line_no", F.col(f"`{text_col}`").alias("line")))


def json_documents(spark: SparkSession, path: str, file_name_col: str | None = None) -> DataFrame:
    """Whole files as (file_name, doc). ``file_name_col`` names a partition
    column holding the logical file name; otherwise the file path is used."""
    raw = spark.read.text(path, wholetext=True)
    name = F.col(file_name_col) if file_name_col else F.col("_metadata.file_path")
    return raw.select(name.alias("file_name"), F.col("value").alias("doc"))


def review_json_items(docs: DataFrame, parsed_bytes: int = PARSED_BYTES) -> DataFrame:
    """Reviews of JSON documents: a list yields one review per item (a
    string; an object's text key, or the object itself as JSON text when the
    key is missing; any other value as JSON text); a document that is not a
    list is one review, its whole text. A list of over ``parsed_bytes`` that
    doesn't parse fails the job with its file's name, since it may be whole and
    only too large to parse."""
    v = strict_json("doc")
    items = F.try_variant_get(v, "$", "array<variant>")
    as_list = docs.where(items.isNotNull()).select(
        "file_name", F.posexplode(items).alias("pos", "item")
    )
    item = F.col("item")
    field = F.try_variant_get(item, key_path(TEXT_KEY), "variant")
    in_object = (
        F.when(field.isNull(), F.to_json(item))
        .when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))
        .otherwise(F.to_json(field))
    )
    text = (
        F.when(F.schema_of_variant(item) == "STRING", F.variant_get(item, "$", "string"))
        .when(F.schema_of_variant(item).startswith("OBJECT"), in_object)
        .otherwise(F.to_json(item))
    )
    listed = as_list.select("file_name", F.col("pos").cast("bigint").alias("pos"), ustrip(text).alias("text"))
    too_large = v.isNull() & F.ltrim("doc").startswith("[") & (F.octet_length("doc") > parsed_bytes)
    failed = F.raise_error(F.concat(F.lit("JSON list too large to parse, split the file: "), "file_name")).cast("string")
    text = F.when(too_large, failed).otherwise(ustrip("doc"))
    whole = docs.where(items.isNull()).select("file_name", F.lit(0).cast("bigint").alias("pos"), text.alias("text"))
    return listed.unionByName(whole).where(F.col("text").isNotNull() & (F.col("text") != ""))


def salvage_annotations(docs: DataFrame) -> DataFrame:
    """Every flat ``{...}`` of each document that parses as a strict JSON
    object, with its position among the file's flat objects; broken objects
    are skipped. Fields are read as text, category, subcategory and tags."""
    spans = docs.select(
        "file_name", F.posexplode(F.regexp_extract_all("doc", F.lit(BRACE_FREE_OBJECT), 0)).alias("pos", "span")
    )
    parsed = spans.withColumn("v", strict_json("span")).where(F.col("v").isNotNull())
    v = F.col("v")
    tags = F.try_variant_get(v, key_path(TAGS_KEY), "array<string>")
    return parsed.select(
        "file_name",
        F.col("pos").cast("bigint").alias("pos"),
        F.try_variant_get(v, key_path(TEXT_KEY), "string").alias("text"),
        F.try_variant_get(v, key_path(CATEGORY_KEY), "string").alias("category"),
        F.try_variant_get(v, key_path(SUBCATEGORY_KEY), "string").alias("subcategory"),
        tags.alias("tags"),
    )


# Unicode white space as Java's (?U)\s sees it, for the DuckDB reference below.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB) for the cleaned review lines.
REVIEW_LINES_CLEAN_SQL = f"""
SELECT review_id, file_name, line_no, t AS text FROM (
  SELECT *, regexp_replace(regexp_replace(line, '^{_WS}+', ''), '{_WS}+$', '') AS t FROM review_inbox
) WHERE t <> ''
"""
