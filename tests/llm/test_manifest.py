"""The hash tree, against one built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from aislekit.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests, fanout, paths):
    """The root of a list of digests; ``paths`` gains each one's siblings."""
    groups = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(s, min(s + fanout, len(digests))) for s in range(0, len(digests), fanout)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    paths[leaf].append(("".join(digests[i] for i in run if i < node), "".join(digests[i] for i in run if i > node)))
        groups = [sum((groups[i] for i in run), []) for run in runs]
        digests = [H(*(digests[i] for i in run)) for run in runs]
    return digests[0]


def expected(rows, fanout):
    """``{leaf: (subroot, root, path)}`` of (lang, doc_id, leaf) rows."""
    trees = {}
    for lang, _, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(lang, []).append(leaf)
    paths = {lang: [[] for _ in leaves] for lang, leaves in trees.items()}
    subroots = [climb(leaves, fanout, paths[lang]) for lang, leaves in trees.items()]
    top = [[] for _ in trees]
    root = climb(subroots, fanout, top)
    return {leaf: (sub, root, path + up) for (lang, leaves), sub, up in zip(trees.items(), subroots, top) for leaf, path in zip(leaves, paths[lang])}


def test_tree_equals_plain_python(spark):
    sizes = {None: 37, "": 1, "de": 16, "en": 301, "ü": 2, "fr": 17}
    rows = [(lang, i if i else None, H(str((lang, i)))) for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, doc_id long, leaf string, tree string, at int")
    for fanout in (2, 3):
        got = manifest.manifest(leaves.repartition(5), "lang", "doc_id", fanout).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
        assert {r.leaf: (r.subroot, r.root, [tuple(s) for s in r.path]) for r in got} == expected(rows, fanout)
        assert len(got) == len(rows) and all(r.again == r.root and r.tree == "x" for r in got)


def test_repeated_rows_one_row_and_no_rows(spark):
    leaf = lambda n: spark.createDataFrame([("en", 1, H("a"))] * n, "lang string, doc_id long, leaf string")
    twice = manifest.manifest(leaf(2), "lang", "doc_id").collect()
    assert {(r.root, r.subroot) for r in twice} == {(H(H("a"), H("a")),) * 2} and len(twice) == 2
    (alone,) = manifest.manifest(leaf(1), "lang", "doc_id").withColumn("proof", manifest.proof_digest(F.col("path"))).collect()
    assert (alone.subroot, alone.root, alone.path, alone.proof) == (H("a"), H("a"), [], H(""))
    assert manifest.manifest(leaf(1).limit(0), "lang", "doc_id").count() == 0


def test_digest_of_a_row(spark):
    rows = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert rows.select(manifest.row_digest(*map(F.col, "abc"))).first()[0] == H("2:12-2:é")
