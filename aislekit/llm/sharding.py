"""Shuffled shards of equal row counts, by an external shuffle in two passes.

The first pass scatters rows over buckets small enough for memory, by a
seeded hash of the whole row. The second puts each bucket in random order
(Fisher-Yates) and deals its rows out to the shards in turn, starting where
the bucket before it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 12 << 20
ROW_BYTES = 16  # counted for a row besides its text
MOST_BUCKETS = 1_000_000  # larger inputs get larger buckets, so that the buckets' offsets stay small


def row_bytes() -> Column:
    """Size of a document: the text's UTF-8 bytes plus a fixed share for the row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All columns and rows of ``docs`` plus ``shard`` (0 to ``n_shards`` - 1)
    and ``slot`` (the row's place in its shard, without gaps from 0).

    Shards differ by one row at most. The order depends on the rows and the
    seed alone as long as the number of partitions stays the same, so a task that
    runs again gives the same places. Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced. Nulls, empty texts and repeated rows are dealt out
    like any other row.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(row_bytes())).first()[0] or 0
    n_buckets = max(1, -(-total // max(bucket_bytes, total // MOST_BUCKETS + 1)))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scattered = docs.select(F.pmod(F.xxhash64(F.lit(seed), row), F.lit(n_buckets)).alias("bucket"), row.alias("row"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    # Sorted first: the rows of a bucket arrive in any order, the shuffle must not depend on it.
    buckets = scattered.groupBy("bucket").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    placed = buckets.join(F.broadcast(starts), "bucket").select("start", F.posexplode(F.shuffle("rows", seed)).alias("pos", "row"))
    place = F.col("start") + F.col("pos")
    return placed.select("row.*", F.pmod(place, F.lit(n_shards)).cast("int").alias("shard"), F.floor(place / n_shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in the order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
