"""The shingle-set join against a brute-force comparison of all pairs."""

import itertools
import random
import re

from aislekit.llm.similar_sets import similar_documents


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        w = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + w]) for i in range(len(words) - w + 1)} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Émile", "ÀB", "Zz"]
    shared = [rng.choice(vocabulary) for _ in range(15)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "two  one", "one\x0btwo"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 90, 200]))] + shared
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_components_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, n long, `block` string")
    for width, percent in ((4, 85), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in similar_documents(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = sorted(similar_documents(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1), (1, 2, 1), (None, 0, None), (None, 2, 1)]


def test_long_texts_with_sketches_of_different_sizes(spark):
    rng = random.Random(8)
    words = [f"v{rng.randrange(10**6)}" for _ in range(1100)]
    other = [f"v{rng.randrange(10**6)}" for _ in range(1000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:990])), (3, " ".join(words[:930])), (4, " ".join(other + words[:60])), (5, " ".join(words[:500] + other[:500]))]
    got = {r[0]: (r[1], r[2]) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)
    assert got[2][1] == 1 and got[4][1] == 4
