"""Phrases that stand out, against a plain-Python count."""

import random
import re
from collections import Counter

import pytest

from aislekit.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n string, phrase string, size string"


def plain(rows, most_words, least, top, inside=50):
    counts, n_words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c < "\x7f" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            for size in range(1, most_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = []
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for q in {p[i : i + s] for s in range(2, len(p)) for i in range(len(p) - s + 1)}:
                longer[q] = max(longer[q], a)
        for p, a in candidates.items():
            score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            if 100 * longer[p] < inside * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n_words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most_words, top, bits", [(3, 2000, 64), (3, 7, 64), (4, 2000, 64), (3, 2000, 9)])
def test_phrases_equal_a_plain_count(spark, most_words, top, bits):
    rng = random.Random(5)
    parts = ["New", "york", "city", "new york", "ÉTÉ", "été", "a", "b", ",", ". ", "\n", "\t", " ", "x y", "?!", "of", "the"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("fr", ""), ("en", "a b " * 20_000), ("es", "word")] + [("de", "the same row")] * 12
    docs = spark.createDataFrame([(1, lang, text, "x", "y", "z") for lang, text in rows], SCHEMA).repartition(5)
    got = phrases.collocations(docs, most_words, 5, top, bits=bits).collect()
    assert sorted(map(tuple, got)) == plain(rows, most_words, 5, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
