"""Near copies by SimHash fingerprints and tables of distances to pivots.

A document's fingerprint has a bit set where most of its word shingles' hashes
have it. Documents whose fingerprints differ in a few bits are near copies.

Fingerprints meet where two of their blocks of bits are equal, which two close
ones always have. A table holds every fingerprint's distances to reference
fingerprints, the pivots: a pair whose distances to any pivot differ by more
than the limit cannot be close and is discarded. What is left is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aislekit.llm.components import connected_components
from aislekit.llm.storage import written
from aislekit.session import ship_package

BITS = 64
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, width: int) -> int:
    """The fingerprint of all shingles of ``width`` words; repeated ones count
    each time. A shorter text is one shingle, one without words gives zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(width, len(words))
    starts, ends = [0, *(ends[:-size] + 1).tolist()], ends[size - 1 :].tolist()
    line = b" ".join(words)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.array([xxh64_intdigest(line[s:e], 42) for s, e in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, fingerprint`` per row."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, width) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def pivots(n: int) -> list[int]:
    """``n`` fingerprints (up to 63) that all differ from each other in half
    of their bits, so that each one discards other pairs."""
    return [int(np.packbits([(i & bit).bit_count() & 1 for bit in range(BITS)]).view(np.int64)[0]) for i in range(1, n + 1)]


def _blocks(n: int) -> list[int]:
    """The fingerprint's bits in ``n`` blocks, as masks."""
    edges = [BITS * k // n for k in range(n + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits)


def close_fingerprints(known: DataFrame, most_bits: int, n_pivots: int) -> DataFrame:
    """``id, component`` for every fingerprint of ``known`` (distinct ones)
    that is linked to another one by at most ``most_bits`` differing bits.

    In each group of equal blocks, all meet the group's first and last member.
    Only where that leaves several components do members of different ones
    meet each other, so a large group of near copies isn't paired throughout.
    """
    near = [f"pivot_{k}" for k in range(n_pivots)]
    distance = lambda p: F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte")
    table = known.select("fingerprint", *[distance(p).alias(name) for p, name in zip(pivots(n_pivots), near)])
    pairs = combinations(_blocks(most_bits + 2), 2)
    keys = F.array(*[F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(_signed(x | y)).alias("bits")) for n, (x, y) in enumerate(pairs)])
    entries = table.select("*", F.explode(keys).alias("key")).select("key.pair", "key.bits", "fingerprint", *near)
    ends = entries.groupBy("pair", "bits").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo < hi")
    groups = written(entries.join(ends, ["pair", "bits"]), "fingerprint-groups")

    differing = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    to_pivot = lambda name, end: F.abs(F.col(name) - F.bit_count(F.col(end).bitwiseXOR(F.lit(pivots(n_pivots)[int(name[6:])]))))
    links = None
    for end in ("lo", "hi"):
        may_link = F.greatest(*[to_pivot(name, end) for name in near]) <= most_bits
        found = groups.where((F.col("fingerprint") != F.col(end)) & may_link & (differing("fingerprint", end) <= most_bits))
        found = found.select(F.col("fingerprint").alias("a"), F.col(end).alias("b"))
        links = found if links is None else links.union(found)
    classes = written(connected_components(links.distinct()), "fingerprint-classes")

    classed = groups.drop("lo", "hi").join(classes.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    classed = classed.withColumn("component", F.coalesce("component", "fingerprint"))
    mixed = classed.groupBy("pair", "bits").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    classed = written(classed.join(mixed.select("pair", "bits"), ["pair", "bits"]), "fingerprint-mixed")
    may_link = F.greatest(*[F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) for name in near]) <= most_bits
    across = classed.alias("a").join(classed.alias("b"), ["pair", "bits"]).where((F.col("a.component") < F.col("b.component")) & may_link)
    across = across.where(differing("a.fingerprint", "b.fingerprint") <= most_bits).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return connected_components(classes.toDF("a", "b").union(across.distinct()))


def near_copies(docs: DataFrame, width: int = 5, most_bits: int = 3, n_pivots: int = 8) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``most_bits`` bits. Texts without a word (null and
    empty ones too) share the fingerprint zero and link like any others.
    Repeated rows get the same result each; a row without an id never names a
    component beside one that has an id. Further columns are ignored.
    """
    signed = written(fingerprints(docs, width), "fingerprints")
    known = written(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints-known")
    found = close_fingerprints(known, most_bits, n_pivots).withColumnRenamed("id", "fingerprint")
    known = known.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
