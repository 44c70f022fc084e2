"""A manifest of a dataset as a tree of hashes (Merkle tree).

Every row is a leaf. Each group of rows has a tree of its own, whose root is a
leaf of the tree over all groups. Whoever holds the last root can check one
row with the hashes beside its way up, without reading the others.

Parents are made by a pivot: conditional aggregates spread the digests of a
parent's children over one column per slot. The concatenated columns hash to
the parent; without a child's own column they are its siblings. One pivot
covers several levels, so that a tree over billions of rows takes few shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.storage import written
from aislekit.operators.joins import join_small

LEVELS = 4  # of the tree in one pivot


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes before it, null as ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in this order. Rows are sorted
    in ranges, so no task holds them all."""
    place = F.monotonically_increasing_id()  # the partition, and the place in it in the last 33 bits
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "manifest-order")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))  # a row per partition
    at = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(starts), "part").select(*rows.columns, at.alias("at"))


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, at, size, digest`` of the nodes ``LEVELS`` levels up. ``sides``
    has, for every level in between and every node there, the digests to its
    left and right under the same parent."""
    width = fanout**LEVELS
    slots = [F.max(F.when(F.col("at") % width == s, F.col("digest"))).alias(f"digest_0_{s}") for s in range(width)]
    runs = nodes.groupBy("tree", F.expr(f"at div {width}").alias("at")).agg(F.max("size").alias("size"), *slots)
    sides = []
    for level in range(LEVELS):
        row = [F.col(f"digest_{level}_{s}") for s in range(fanout ** (LEVELS - level))]
        unfinished = F.col("size") > fanout**level  # a tree ends where one node is left
        children = [row[s : s + fanout] for s in range(0, len(row), fanout)]
        parents = [F.when(unfinished & c[0].isNotNull(), F.sha2(F.concat_ws("", *c), 256)).otherwise(c[0]) for c in children]
        beside = [F.struct(F.concat_ws("", *c[:s]).alias("left"), F.concat_ws("", *c[s + 1 :]).alias("right")) for c in children for s in range(fanout)]
        sides.append(F.when(unfinished, F.array(*beside)))
        runs = runs.withColumns({f"digest_{level + 1}_{s}": p for s, p in enumerate(parents)})
    size = F.ceil(F.col("size") / width).alias("size")
    return runs.select("tree", "at", size, F.col(f"digest_{LEVELS}_0").alias("digest"), F.array(*sides).alias("sides"))


def _grow(nodes: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """The pivots over trees of at most ``most`` leaves; the last one has a row per tree."""
    runs = []
    while not runs or most > 1:
        runs.append(written(_pivot(runs[-1] if runs else nodes, fanout), "manifest-level"))
        most = -(-most // fanout**LEVELS)
    return runs


def _descend(nodes: DataFrame, runs: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the ``path`` up from each one and the ``ends`` it leads
    to, both given for the roots (``tree, at, path, ends``)."""
    width = fanout**LEVELS
    above = roots
    for below, run in reversed(list(zip([nodes, *runs[:-1]], runs))):
        parents = run.join(above.select("tree", "at", "path", "ends"), ["tree", "at"]).select("tree", F.col("at").alias("up"), "sides", "path", "ends")
        own = [F.get(F.get("sides", F.lit(k)), F.expr(f"cast(at % {width} div {fanout**k} as int)")) for k in range(LEVELS)]
        path = F.concat(F.filter(F.array(*own), lambda s: s.isNotNull()), "path")
        below = below.drop("sides").withColumn("up", F.expr(f"at div {width}"))
        above = below.join(parents, ["tree", "up"]).withColumn("path", path).drop("up", "sides")
    return above


def manifest(leaves: DataFrame, group: str, key: str, fanout: int = 2) -> DataFrame:
    """All columns and rows of ``leaves`` plus ``subroot``, ``root`` and ``path``.

    ``leaves`` has each row's digest in ``leaf``. Leaves of a group are ordered
    by ``key``, equal keys by their digests; groups by their value. Null comes
    first in both, and is a group like any other. ``fanout`` neighbours have
    one parent; a node without neighbours is hashed alone until one is left.
    ``path`` lists the digests to the left and right of the way from the leaf
    to the root. An empty table has no rows and no root. Columns of ``leaves``
    named like the new ones are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "path")])
    entries = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"), row.alias("row"))
    entries = numbered(entries, "group", "key", "digest")
    groups = entries.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    trees = numbered(groups, "group").select(F.col("group").alias("of"), "first", "size", F.col("at").alias("tree"))
    n_trees, most = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = join_small(entries, trees, F.col("group").eqNullSafe(F.col("of")))
    nodes = nodes.select("tree", (F.col("at") - F.col("first")).alias("at"), "size", "digest", "row")

    runs = _grow(nodes, most, fanout)
    subroots = runs[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(n_trees).alias("size"), "digest")
    top = _grow(subroots, n_trees, fanout)
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    root = top[-1].select("tree", "at", no_path.alias("path"), F.struct(F.col("digest").alias("root")).alias("ends"))
    ends = F.struct(F.col("digest").alias("subroot"), F.col("ends.root").alias("root")).alias("ends")
    roots = _descend(subroots, top, root, fanout).select(F.col("at").alias("tree"), F.lit(0).alias("at"), "path", ends)
    return _descend(nodes, runs, roots, fanout).select("row.*", "ends.subroot", "ends.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a ``path`` of the manifest."""
    return F.aggregate(path, leaf, lambda digest, side: F.sha2(F.concat(side["left"], digest, side["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings along a ``path``."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)
