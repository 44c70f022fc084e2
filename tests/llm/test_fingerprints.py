"""SimHash fingerprints and their links, against plain-Python versions."""

import random

import pytest
import xxhash

from aislekit.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, fingerprint string, component string"
ODD = [None, "", " \t", "A b", "a  B", "one", "é" * 5000, "w x y z " * 40_000]


def plain(text, width):
    words = [w for w in "".join(c.lower() if c < "\x7f" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    hashes = [xxhash.xxh64(" ".join(words[i : i + width]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most_bits):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= most_bits:
                root[top(a)] = top(b)
    return {p: top(p) for p in root}


@pytest.mark.parametrize("width, most_bits", [(4, 4), (5, 3)])
def test_near_copies_equal_brute_force(spark, width, most_bits):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(1, 200))
        for _ in range(rng.randrange(8)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "NEW"
            texts.append(" ".join(copy))
    prints = [plain(t, width) for t in texts]
    of = components(set(prints), most_bits)
    first = {}
    for i, p in enumerate(prints, 1):
        first.setdefault(of[p], i)
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, 1)], SCHEMA)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fp.near_copies(rows, width, most_bits).collect()}
    assert got == {i: (p, first[of[p]]) for i, p in enumerate(prints, 1)}


def test_links_of_dense_and_spread_fingerprints(spark):
    rng = random.Random(4)
    known = {rng.getrandbits(64) for _ in range(300)}
    for centre in rng.sample(sorted(known), 5):
        known |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(150)}
    signed = lambda p: p - 2**64 if p >> 63 else p
    found = fp.close_fingerprints(spark.createDataFrame([(signed(p),) for p in known], "fingerprint long"), 4, 8).collect()
    groups, want = {}, {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.id % 2**64)
    for p, top in components(known, 4).items():
        want.setdefault(top, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_no_documents(spark):
    assert fp.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pivots_are_far_from_each_other():
    pivots = fp.pivots(63)
    assert {((a ^ b) % 2**64).bit_count() for a in pivots for b in pivots if a != b} == {32}
