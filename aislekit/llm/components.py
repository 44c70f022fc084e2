"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.storage import written
from aislekit.operators.joins import join_small, small_side


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that the columns ``a`` and ``b`` link
    to another one; the component is its smallest id.

    Each round merges every node into the first of its neighbours and itself
    and keeps the edges between merged nodes, until none is left. The first
    round orders nodes by id, which settles groups around their smallest id at
    once; later ones order them by hash, so that long chains shrink by a share
    of their length. Rounds are written to the shared folder, so lineage stays
    short.
    """
    edges = written(edges.select("a", "b").where("a <> b"), "links")
    merges: list[DataFrame] = []
    while not edges.isEmpty():

        def place(node: str) -> Column:
            return F.struct((F.xxhash64(node) if merges else F.lit(0)).alias("rank"), F.col(node).alias("id"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        merged = written(first.select(F.col("a").alias("id"), F.least("first", place("a"))["id"].alias("root")), "merged")
        merges.append(merged)
        roots = small_side(merged)
        for end in ("a", "b"):
            edges = edges.join(roots.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")), end)
        edges = written(edges.where("a_root <> b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("id").alias("root"), F.col("root").alias("last"))
        found = join_small(merges.pop(), later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return join_small(found, smallest, "root").select("id", "component")
