"""Documents whose sets of word shingles overlap, joined exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join is exact: hashing, ordering and skipping only decide
which pairs are compared, never which pairs link.

1. Documents with equal sets are one set from here on.
2. Every set is sorted with the corpus's frequent shingles last, the most
   frequent at the end. Two similar sets must share a shingle in their first
   few, so only those are indexed.
3. An index list is blocked by set size; size and position bounds skip
   partners that cannot reach the threshold, and a parity sketch skips most
   of the rest.
4. The first member of each block is compared with the others first. Sets
   that link to it are one class, so their links to each other need no
   comparison; only pairs from different classes are compared afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.components import connected_components
from aislekit.llm.storage import written
from aislekit.llm.words import shingles, word_blocks
from aislekit.operators.joins import join_small
from aislekit.session import ship_package

SKETCH_BITS = 1024  # at least; a larger set has a bit per shingle or more


def _text_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    for block in word_blocks(texts.tolist()):
        for lo, hi in zip(block.bounds[:-1], block.bounds[1:]):
            yield shingles(block.hashes[lo:hi], width)


def frequent_shingles(docs: DataFrame, width: int, share: float, most: int) -> pd.Series:
    """Counts of the shingles found in about ``share`` of the documents or
    more, by shingle. Counted over all documents batch by batch: what is that
    frequent overall is as frequent in some batch. The counts only order
    shingles, so their bound of ``most`` entries changes no result."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(_text_sets(batch["text"], width))
            values, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.array([], np.uint64), np.array([], np.int64))
            often = counts >= max(3, share * len(batch))
            yield pd.DataFrame({"shingle": values[often].view(np.int64), "n": counts[often]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    return pd.Series(rows["n"].to_numpy(), rows["shingle"].to_numpy().view(np.uint64)).sort_index()


def _rarest_first(shingle_set: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if len(values) == 0:
        return shingle_set
    at = np.minimum(np.searchsorted(values, shingle_set), len(values) - 1)
    return shingle_set[np.argsort(np.where(values[at] == shingle_set, counts[at], 0), kind="stable")]


def _parity_sketch(shingle_set: np.ndarray) -> np.ndarray:
    """Whether each of 2^k buckets holds an odd number of the shingles. Two
    sets differ in at least as many shingles as their sketches do in bits."""
    bits = max(SKETCH_BITS, 1 << len(shingle_set).bit_length())
    odd = np.bincount((shingle_set % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _halved(sketch: Column, other: Column) -> Column:
    """``sketch`` over half as many buckets where ``other`` has fewer."""
    half = (F.size(sketch) / 2).cast("int")
    folded = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), folded).otherwise(sketch)


def set_signatures(docs: DataFrame, width: int, percent: int, frequent: pd.Series) -> DataFrame:
    """Per document: size and identity of its set, parity sketch, and the
    first shingles in the common order."""
    known = docs.sparkSession.sparkContext.broadcast((frequent.index.to_numpy(np.uint64), frequent.to_numpy(np.int64)))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in _text_sets(batch["text"], width):
                n = len(s)
                first = _rarest_first(s, *known.value)[: n - -(-percent * n // 100) + 1] if n else s
                same = f"{int(s.sum()):016x}{int(np.bitwise_xor.reduce(s * (s | np.uint64(1)))):016x}" if n else ""
                rows.append((n, same, _parity_sketch(s), first.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n", "same", "sketch", "first"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(sign, f"doc_id {kind}, n long, same string, sketch array<long>, first array<long>")


def _may_link(percent: int) -> Column:
    """Size and position bounds for index entries ``a`` and ``b`` of one shingle:
    true for the first shingle that two linked sets share."""
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    rest = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return sizes & (rest * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)


def linked_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole sets reach the threshold."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    sketches = _halved(F.col("s_a"), F.col("s_b")), _halved(F.col("s_b"), F.col("s_a"))
    differ = F.aggregate(F.zip_with(*sketches, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    near = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    # Sketches still of unequal length give null, which rules nothing out.
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(F.coalesce(near, F.lit(True)))
    close = written(close.select("a", "b"), "similar-candidates")
    involved = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    # Written, so that adaptive execution can split the joins below where many
    # pairs share one document.
    texts = written(join_small(docs.select("doc_id", "text"), involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "similar-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(_text_sets(batch["text_a"], width), _text_sets(batch["text_b"], width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    text = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return close.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, frequent_share: float = 0.0003, frequent_most: int = 500_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``n_shingles`` is the size of the document's set of ``width``-word
    shingles; a shorter text is one shingle, an empty or null text has none
    and links with nothing. ``component_id`` is the smallest ``doc_id``
    reachable over links of ``percent`` % similarity or more. Repeated rows
    get the same result each; a row without an id gets a component only
    through an equal text with an id. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    frequent = frequent_shingles(docs, width, frequent_share, frequent_most)
    signed = written(set_signatures(docs, width, percent, frequent), "similar-signatures")
    equal = signed.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("set_id"))
    sets = signed.where("n > 0").join(equal, "same").where("doc_id = set_id").dropDuplicates(["doc_id"])
    sets = written(sets.select("doc_id", "n", "sketch", "first"), "similar-sets")

    entries = sets.select("doc_id", "n", F.posexplode("first").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("in_sets")).where("in_sets > 1").select("shingle")
    block = F.floor(F.log("n") / math.log(100 / percent)).alias("block") if percent < 100 else F.col("n").alias("block")
    lists = written(entries.join(shared, "shingle").select("shingle", "doc_id", "n", "pos", block), "similar-index")

    heads = lists.groupBy("shingle", "block").agg(F.min(F.struct("doc_id", "n", "pos")).alias("head")).select("shingle", "block", "head.*")
    heads = heads.union(heads.withColumn("block", F.col("block") + 1)).alias("b")
    to_heads = lists.alias("a").join(heads, ["shingle", "block"]).where(F.col("a.doc_id") != F.col("b.doc_id"))
    pair = lambda df: df.where(_may_link(percent)).select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()
    tried = written(pair(to_heads), "similar-heads")
    links = written(linked_pairs(tried, docs, sets, width, percent), "similar-links")

    classes = written(connected_components(links), "similar-classes").withColumnRenamed("id", "doc_id")
    classed = lists.join(classes, "doc_id", "left").withColumn("class", F.coalesce("component", "doc_id"))
    mixed = classed.groupBy("shingle").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi").select("shingle")
    classed = written(classed.join(mixed, "shingle").select("shingle", "doc_id", "n", "pos", "class"), "similar-mixed")
    across = classed.alias("a").join(classed.alias("b"), "shingle").where("a.class < b.class")
    more = linked_pairs(pair(across).join(tried, ["a", "b"], "left_anti"), docs, sets, width, percent)

    found = connected_components(classes.toDF("a", "b").union(more)).withColumnRenamed("id", "set_id")
    known = equal.join(found, "set_id", "left").select("same", F.coalesce("component", "set_id").alias("component_id"))
    return signed.join(known, "same", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
