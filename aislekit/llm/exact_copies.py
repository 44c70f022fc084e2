"""Exact copies, found through an extendible-hash index on shared files.

The index has one entry per distinct text. Texts whose 64-bit key is equal
hang in one chain and are told apart by their bytes. Entries live in bucket
files that each cover a range of keys: a directory over the keys' first bits
doubles until no bucket holds more entries than its capacity. One task owns a
bucket when its file is written, and lookups go by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.storage import written
from aislekit.session import new_run_dir

MOST_BITS = 16  # the directory never has more than 2**16 slots
CAPACITY = 500_000


def comparable_text(text: str = "text") -> Column:
    """The text with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(bits: int) -> Column:
    """The first ``bits`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)


def directory(entries_by_slot: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """``(first slot, slots covered)`` of every bucket. A bucket over its
    capacity splits in two; a directory at its largest leaves it as it is."""
    done, open_buckets = [], [(0, 1 << MOST_BITS)]
    while open_buckets:
        first, width = open_buckets.pop()
        held = sum(entries_by_slot.get(s, 0) for s in range(first, first + width))
        if held <= capacity or width == 1:
            done.append((first, width))
        else:
            open_buckets += [(first, width // 2), (first + width // 2, width // 2)]
    return sorted(done)


def text_index(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per distinct text, read from the bucket files: ``key``,
    ``text_sha256``, ``keep_id`` (smallest ``doc_id``), ``group_size``, ``bucket``."""
    text = docs.select("doc_id", comparable_text().alias("text")).withColumn("key", F.xxhash64("text"))
    # Copies meet first inside each scan task, so a text with many copies moves as a few rows.
    chains = text.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = written(chains.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "copies-entries")
    held = {r["slot"]: r["n"] for r in entries.groupBy(_slot(MOST_BITS).alias("slot")).agg(F.count("*").alias("n")).collect()}
    buckets = docs.sparkSession.createDataFrame(
        [(slot, number) for number, (first, width) in enumerate(directory(held, capacity)) for slot in range(first, first + width)], "slot int, bucket int"
    )
    path = new_run_dir(docs.sparkSession, "copies-index")
    placed = entries.withColumn("slot", _slot(MOST_BITS)).join(F.broadcast(buckets), "slot").drop("slot")
    placed.repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their ``comparable_text`` is. The smallest ``doc_id``
    of equal texts stays; rows that repeat both id and text are marked alike,
    and a row without an id never stays beside one that has one. Further
    columns are ignored.
    """
    index = text_index(docs, capacity).select("key", "text_sha256", "keep_id", "group_size")
    text = docs.select("doc_id", comparable_text().alias("text"))
    rows = text.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(index, ["key", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")
