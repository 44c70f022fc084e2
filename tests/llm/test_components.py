"""Connected components against a plain union of sets."""

import random

from aislekit.llm.components import connected_components


def expected(edges):
    groups = {}
    for a, b in edges:
        if a == b or a is None or b is None:
            continue
        joined = groups.get(a, {a}) | groups.get(b, {b})
        for node in joined:
            groups[node] = joined
    return {node: min(group) for node, group in groups.items()}


def found(spark, edges, kind="long"):
    rows = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["component"] for r in rows}


def test_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000 + i, 1020) for i in range(40)]
    mixed = [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)]
    edges = chain + star + mixed + [(5, 5), (7, None), (1, 0)]
    rng.shuffle(edges)
    assert found(spark, edges) == expected(edges)


def test_text_ids_and_no_edges(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "x")]
    assert found(spark, edges, "string") == {"a": "a", "b": "a", "c": "a"}
    assert found(spark, []) == {}
