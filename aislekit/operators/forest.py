"""A regression forest on token counts, grown as Spark jobs: bootstrapped trees,
every feature at each split, no limit of depth.

Samples with the same tokens can't be told apart by any split, so a tree grows
on distinct token bags with summed weights. A node with many bags is split by
sums that Spark adds up over all samples. Once a node is small enough for one
task, its bags are brought together there and the task grows the rest below it.
Samples that a tree should predict travel along without weight, so no model has
to be kept: its size would be that of the samples times the trees.

How often a tree draws a sample (Poisson with mean 1) follows from a hash of the
sample's id and the tree, so that all passes over the samples see the same draws.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.operators.joins import fits_broadcast
from aislekit.session import new_run_dir, ship_package

TASK_BAGS = 250_000  # bags below which one task grows the rest of a node
TASK_SAMPLES = 50_000  # samples that one task deals to the trees
FILLED = 50_000_000  # counts, with those of 0, that a task holds for fast look-up
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
NODE_KEYS = ("fold", "tree", "node")


# --- Splits -----------------------------------------------------------------------


def token_entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """``row, feature, count`` of every distinct token of each bag, and the features' tokens."""
    lists = pc.split_pattern(bags, ",")
    codes = lists.flatten().dictionary_encode()
    names = codes.dictionary.to_pylist()
    order = np.argsort(np.array(names, dtype=object))
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    feature = rank[codes.indices.to_numpy()]
    row = np.repeat(np.arange(len(bags)), pc.list_value_length(lists).to_numpy())
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])][: len(row)])
    return row[first], feature[first], np.diff(np.r_[first, len(row)]), [names[i] for i in order]


def runs(x: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, x[1:] != x[:-1]][: len(x)])


def sums_by_cell(cell: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """``cell, weight, total`` summed by cell and ordered by it, without cells that have no weight."""
    order = np.argsort(cell)
    cell = cell[order]
    first = runs(cell)
    weights, totals = np.add.reduceat(weight[order], first), np.add.reduceat(total[order], first)
    found = np.flatnonzero(weights > 0)
    return cell[first[found]], weights[found], totals[found]


def best_splits(node, feature, count, weight, total, node_weight, node_mean) -> tuple[np.ndarray, ...]:
    """The split of each node that lowers the squared error most:
    ``node, feature, threshold, gain``; nodes that no split improves are left out.

    The entries name the counts above 0, ordered by node, feature and falling
    count; what a node has beyond them has count 0. ``total`` is what the entry's
    samples have above the node's mean."""
    column = runs(node * (feature.max(initial=0) + 1) + feature)
    sizes = np.diff(np.r_[column, len(node)])
    above = lambda x: (sums := np.cumsum(x)) - np.repeat((sums - x)[column], sizes)
    right, right_total = above(weight), above(total)
    left = node_weight[node] - right
    gain = np.where(left > 0, right_total**2 * (1 / right + 1 / np.maximum(left, 1)), 0.0)
    gain[gain <= 1e-18 * (node_weight * node_mean**2)[node]] = 0.0  # rounding, not a difference
    first = runs(node)
    if not len(first):
        return first, first, gain, gain
    most = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.r_[first, len(node)]))
    at = np.flatnonzero((gain >= most * (1 - 1e-8)) & (gain > 0))  # of equal ones the first token, however sums were rounded
    at = at[runs(node[at])]
    after = np.minimum(at + 1, len(node) - 1)
    lower = np.where((after > at) & (node[after] == node[at]) & (feature[after] == feature[at]), count[after], 0)
    return node[at], feature[at], (count[at] + lower) / 2, gain[at]


def exact(x: np.ndarray) -> np.ndarray:
    """``x`` with so many binary places that sums and differences of any of it aren't rounded."""
    step = 2.0 ** (math.ceil(math.log2(np.abs(x).sum() or 1.0)) - 52)
    return np.round(x / step) * step


def grow(row, feature, count, weight, total, features: int, levels: float) -> tuple[np.ndarray, np.ndarray]:
    """The prediction for each row and each feature's gain, of a tree grown level by level.

    While nodes are large, each has a table of sums by feature and count. Only the
    smaller part of a split is added up; the larger one has what remains. So a
    tree that takes off few rows at a time costs little for each of its levels."""
    predicted, gains = np.full(len(weight), np.nan), np.zeros(features)
    if not weight.any():  # a tree that drew no sample at all
        return predicted, gains
    counts = count.max() + 1
    names, kind = np.unique(feature * counts + counts - 1 - count, return_inverse=True)  # a feature's high counts first
    kinds, name_feature, name_count = len(names), names // counts, counts - 1 - names % counts
    place, first = row * features + feature, np.searchsorted(row, np.arange(len(weight) + 1))
    size, first = np.diff(first), first[:-1]
    filled = np.zeros(len(weight) * features if len(weight) * features <= FILLED else 0, np.min_scalar_type(counts))  # all counts, also those of 0
    if len(filled):
        filled[place] = count
    middle = total.sum() / weight.sum()
    rest = exact(total - weight * middle)

    def cells(rows: np.ndarray, node: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = size[rows]
        at = np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(node * kinds, sizes) + kind[at], np.repeat(weight[rows], sizes), np.repeat(rest, sizes)

    live, node, nodes, tables = np.arange(len(weight)), np.zeros(len(weight), np.int64), 1, None
    while len(live):
        w, t = weight[live], total[live]
        node_weight = np.bincount(node, w, nodes)
        mean = np.bincount(node, t, nodes) / node_weight
        predicted[live] = mean[node]
        if levels <= 0:
            break
        levels -= 1
        if len(live) < 1000 or nodes * kinds > 16 * len(live):  # sorting few entries takes less than a table
            tables = None
            cell, weights, totals = sums_by_cell(*cells(live, node, t - w * mean[node]))
            at = cell // kinds
        else:
            if tables is None:
                cell, *values = cells(live, node, rest[live])
                tables = [np.bincount(cell, x, nodes * kinds) for x in values]
            else:
                rows = np.bincount(node, minlength=nodes)
                smaller = (rows[1::2] < rows[::2]).astype(np.int64)
                part = np.flatnonzero(smaller[node >> 1] == node & 1)
                cell, *values = cells(live[part], node[part] >> 1, rest[live[part]])
                pairs = np.arange(nodes // 2)
                for i, x in enumerate(values):
                    added = np.bincount(cell, x, nodes // 2 * kinds).reshape(-1, kinds)
                    whole, both = tables[i].reshape(-1, kinds)[split], np.empty((nodes // 2, 2, kinds))
                    both[pairs, smaller], both[pairs, 1 - smaller] = added, np.subtract(whole, added, out=whole)
                    tables[i] = both.ravel()
            cell = np.flatnonzero(tables[0] > 0)
            at, weights = cell // kinds, tables[0][cell]
            totals = tables[1][cell] - weights * (mean - middle)[at]
        of = cell - at * kinds
        split, by, threshold, gain = best_splits(at, name_feature[of], name_count[of], weights, totals, node_weight, mean)
        gains += np.bincount(by, gain, features)
        child, by_node, limit = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes)
        child[split], by_node[split], limit[split] = 2 * np.arange(len(split)), by, threshold
        going = np.flatnonzero(child[node] >= 0)
        live, node = live[going], node[going]
        asked = live * features + by_node[node]
        if len(filled):
            own_count = filled[asked]
        else:
            at = np.minimum(np.searchsorted(place, asked), len(place) - 1)
            own_count = np.where(place[at] == asked, count[at], 0)
        node, nodes = child[node] + (own_count > limit[node]), 2 * len(split)
    return predicted, gains


# --- Passes over the samples --------------------------------------------------------


@dataclass
class Top:
    """The first splits of one tree, in the order in which they were made."""

    splits: list[tuple[int, str, float, int]] = field(default_factory=list)  # node, token, threshold, left child (the right one follows)
    values: dict[int, float] = field(default_factory=dict)  # predictions of nodes that aren't split further
    depth: dict[int, int] = field(default_factory=lambda: {0: 0})


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` draws each sample."""
    x = keys.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 + seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWS, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def bags_of_trees(batch: pa.RecordBatch, tops: dict[tuple[int, int], Top], folds: list[int], trees: int, seed: int):
    """For every fold left out and tree: ``fold, tree, node, weight, total, held``
    of the batch's distinct bags, after ``(bags, entries)`` of the batch."""
    codes = batch.column("bag").dictionary_encode()
    bags, bag = codes.dictionary, codes.indices.to_numpy()
    entries = token_entries(bags)
    row, feature, count, names = entries
    yield bags, entries
    own, rate, keys = (batch.column(c).to_numpy() for c in ("fold", "rate", "key"))
    number = {name: i for i, name in enumerate(names)}
    for tree in range(trees):
        drawn = draws(keys, tree, seed)
        for fold in folds:
            used = np.where(own == fold, 0.0, drawn)
            weight = np.bincount(bag, used, len(bags))
            total = np.bincount(bag, used * rate, len(bags))
            held = np.bincount(bag, own == fold, len(bags)) > 0
            node = np.zeros(len(bags), np.int64)
            for parent, token, threshold, left in tops[fold, tree].splits if tops else ():
                high = np.zeros(len(bags), np.int64)
                high[row[(feature == number.get(token, -1)) & (count > threshold)]] = 1
                node = np.where(node == parent, left + high, node)
            yield fold, tree, node, weight, total, held


def packed(bags: pa.Array, weight: np.ndarray, total: np.ndarray, held: np.ndarray) -> bytes:
    """Bags of a node as one value, which Spark passes on faster than lists."""
    batch = pa.RecordBatch.from_arrays([bags, pa.array(weight), pa.array(total), pa.array(held)], names=["bag", "weight", "total", "held"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def split_large_nodes(samples: DataFrame, folds: list[int], trees: int, seed: int, levels: float, task_bags: int) -> tuple[dict, list]:
    """The first splits of all trees, down to nodes of at most ``task_bags``
    bags, and the gains ``(fold, tree, token, gain)`` of these splits."""
    if fits_broadcast(samples.select("bag").distinct(), task_bags):
        return {}, []
    tops = {(fold, tree): Top() for fold in folds for tree in range(trees)}
    large, gains = {key: {0} for key in tops}, []

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bags_of_trees(batch, tops, folds, trees, seed)
            _, (row, feature, count, names) = next(found)
            counts = count.max() + 1
            kinds, kind = np.unique(feature * counts + count, return_inverse=True)
            tokens = pa.array([*[names[i] for i in kinds // counts], None], pa.string())  # a node's own sums have no token
            high = pa.array(np.r_[kinds % counts, 0])
            for fold, tree, node, weight, total, held in found:
                for one in large[fold, tree]:
                    own = (node == one) & ((weight > 0) | held)
                    add = lambda x: np.r_[np.bincount(kind, (x * own)[row], len(kinds)), x[own].sum()]
                    bags = add(np.ones(len(own))).astype(np.int64)
                    found_here = pa.array(np.flatnonzero(bags))
                    same = lambda value: pa.array(np.full(len(bags), value))
                    columns = [same(fold), same(tree), same(one), tokens, high, pa.array(bags), pa.array(add(weight)), pa.array(add(total))]
                    yield pa.RecordBatch.from_arrays([c.take(found_here) for c in columns], names=[*NODE_KEYS, "token", "count", "bags", "weight", "total"])

    def choose(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_null(table["token"]))
        table = table.filter(pc.and_(pc.is_valid(table["token"]), pc.greater(table["weight"], 0))).sort_by([("token", "ascending"), ("count", "descending")])
        key = [whole[c][0].as_py() for c in NODE_KEYS]
        bags, weight, total = (whole[c].to_numpy() for c in ("bags", "weight", "total"))
        mean = total / np.maximum(weight, 1)
        codes = table["token"].combine_chunks().dictionary_encode()
        column = lambda c: table[c].to_numpy()
        above_mean = column("total") - column("weight") * mean
        _, by, threshold, gain = best_splits(np.zeros(len(table), np.int64), codes.indices.to_numpy().astype(np.int64), column("count"), column("weight"), above_mean, weight, mean)
        result = dict(zip(NODE_KEYS, key)) | {"token": None, "threshold": None, "gain": None, "high": None, "bags": bags[0], "mean": mean[0]}
        if len(by):
            token = codes.dictionary[int(by[0])].as_py()
            high = column("bags")[(codes.indices.to_numpy() == by[0]) & (column("count") > threshold[0])].sum()
            result |= {"token": token, "threshold": threshold[0], "gain": gain[0], "high": high}
        return pa.Table.from_pylist([result], schema=pa.schema([*[(c, pa.int64()) for c in NODE_KEYS], ("token", pa.string()), ("threshold", pa.float64()), ("gain", pa.float64()), ("high", pa.int64()), ("bags", pa.int64()), ("mean", pa.float64())]))

    while any(large.values()):
        parts = samples.mapInArrow(sums, "fold long, tree long, node long, token string, count long, bags long, weight double, total double")
        added = parts.groupBy(*NODE_KEYS, "token", "count").agg(*[F.sum(c).alias(c) for c in ("bags", "weight", "total")])
        chosen = added.groupBy(*NODE_KEYS).applyInArrow(choose, "fold long, tree long, node long, token string, threshold double, gain double, high long, bags long, mean double")
        rows = chosen.collect()
        large = {key: set() for key in tops}
        for r in rows:
            top = tops[r["fold"], r["tree"]]
            depth = top.depth[r["node"]]
            if r["token"] is None or depth >= levels:
                top.values[r["node"]] = r["mean"]
                continue
            left = len(top.depth)
            top.splits.append((r["node"], r["token"], r["threshold"], left))
            top.depth |= {left: depth + 1, left + 1: depth + 1}
            gains.append((r["fold"], r["tree"], r["token"], r["gain"]))
            sizes = {left: r["bags"] - r["high"], left + 1: r["high"]}
            large[r["fold"], r["tree"]] |= {node for node, size in sizes.items() if size > task_bags}
    return tops, gains


def grown_trees(samples: DataFrame, folds: list[int], trees: int, seed: int, max_depth: int | None, task_bags: int = TASK_BAGS) -> DataFrame:
    """Grow ``trees`` trees for each of ``folds``, without the samples of that fold.

    ``samples`` has ``bag`` (sorted tokens, joined by commas), ``fold``, ``rate``
    and ``key`` (a hash of the id). Returns rows of two kinds: ``fold, tree,
    token, value`` with the gain by each token, and ``fold, tree, bag, value``
    with the prediction for each bag of the fold."""
    spark = samples.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "forest_samples")
    # A few MB of samples are hours of work, so they are dealt by their number, not by their size.
    tasks = max(spark.sparkContext.defaultParallelism, samples.count() // TASK_SAMPLES)
    samples.repartition(tasks, "bag").sortWithinPartitions("bag", "key").write.parquet(path)
    samples = spark.read.schema(samples.schema).parquet(path).repartition(tasks, "bag")
    levels = math.inf if max_depth is None else max_depth
    tops, gains = split_large_nodes(samples, folds, trees, seed, levels, task_bags)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bags_of_trees(batch, tops, folds, trees, seed)
            bags, _ = next(found)
            part = batch.column("key")[0].as_py()
            for fold, tree, node, weight, total, held in found:
                top = tops[fold, tree] if tops else Top()
                rows = []
                for one in np.unique(node) if top.splits else [0]:
                    at = np.flatnonzero((node == one) & ((weight > 0) | held))
                    w, t = weight[at], total[at]
                    settled = one in top.values
                    if settled:  # any part of such a node predicts the same
                        w, t = np.ones(len(at)), np.full(len(at), top.values[one])
                    rows.append((fold, tree, int(one), part if settled else 0, top.depth[one], packed(bags.take(pa.array(at)), w, t, held[at])))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*NODE_KEYS, "part", "depth", "bags"])

    def finish(table: pa.Table) -> pa.Table:
        found = pa.concat_tables([pa.ipc.open_stream(b.as_buffer()).read_all() for b in table["bags"]])
        bags = found["bag"].combine_chunks()
        weight, total, held = (found[c].to_numpy() for c in ("weight", "total", "held"))
        row, feature, count, names = token_entries(bags)
        predicted, gain = grow(row, feature, count, weight, total, len(names), levels - table["depth"][0].as_py())
        used, asked = np.flatnonzero(gain), np.flatnonzero(held & ~np.isnan(predicted))
        size = len(used) + len(asked)
        same = lambda c: pa.array(np.full(size, table[c][0].as_py()), pa.int64())
        tokens = pa.concat_arrays([pa.array([names[i] for i in used], pa.string()), pa.nulls(len(asked), pa.string())])
        of_bags = pa.concat_arrays([pa.nulls(len(used), pa.string()), bags.take(pa.array(asked))])
        return pa.table([same("fold"), same("tree"), tokens, of_bags, pa.array(np.r_[gain[used], predicted[asked]])], names=["fold", "tree", "token", "bag", "value"])

    dealt = samples.mapInArrow(deal, "fold long, tree long, node long, part long, depth long, bags binary")
    schema = "fold long, tree long, token string, bag string, value double"
    grown = dealt.groupBy(*NODE_KEYS, "part").applyInArrow(finish, schema)
    if not gains:
        return grown
    return grown.unionByName(spark.createDataFrame([(f, t, token, None, g) for f, t, token, g in gains], schema))
