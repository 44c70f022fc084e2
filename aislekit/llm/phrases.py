"""Phrases whose words stand together more often than their parts suggest.

Every run of a few words gets a Rabin-Karp fingerprint: over a block of texts,
prefix sums of a polynomial give the fingerprint of any run by one subtraction.
Only fingerprints and their counts are shuffled. The texts are then read again
for the words of those runs whose fingerprint is frequent, which are counted by
their words, so that runs which share a fingerprint are told apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.storage import written
from aislekit.operators.joins import join_small
from aislekit.session import ship_package

BLOCK_BYTES = 8 << 20  # texts whose runs are counted at once; a longer text is a block of its own
READ_BYTES = 2 << 20  # the same when their frequent runs are read, which takes more memory
FILTER_BITS = 27  # the filter of frequent fingerprints has 2^27 bits, 16 MB, for a corpus of any size
TOP_PARTS = 64  # in which each language's best phrases are found before they are ranked

_GAP = np.zeros(256, np.uint8)
_GAP[list(b" \t")] = 1  # between words
_GAP[list(b".,;:!?\n\v\f\r")] = 2  # between pieces
_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240417).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def tidied(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes with A-Z lower-cased and one space for each run
    of blanks, so that the bytes of a run of words are the phrase itself."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower().replace(b"\t", b" ") + b"\n", np.uint8)
    gap = _GAP[raw]
    return raw[(gap != 1) | (np.concatenate([[1], gap[:-1]]) == 0)]


class Block:
    """Tidied texts, one after the other, and where their words are."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        self.raw = np.concatenate(texts)
        inside = np.concatenate([[False], _GAP[self.raw] == 0])
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        self.joined = (self.starts[1:] == self.ends[:-1] + 1) & (self.raw[self.ends[:-1]] == 32)  # with the next word, in one piece

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``size`` words start and end."""
        whole = np.ones(max(len(self.starts) - size + 1, 0), bool)
        for k in range(size - 1):
            whole &= self.joined[k : k + len(whole)]
        at = np.flatnonzero(whole)
        return self.starts[at], self.ends[at + size - 1]

    def fingerprints(self, most_words: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(size, starts, ends, fingerprints)`` of the runs of each size."""
        n = len(self.raw)
        power = np.full(n + 1, _BASE, np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        sums = np.zeros(n + 1, np.uint64)
        sums[1:] = _BYTE_VALUES[self.raw]
        sums[1:] *= power[:-1]
        np.cumsum(sums, out=sums)
        power *= np.uint64(pow(_BASE, -n, 2**64))  # now power[n - s] divides by the base to the power of s
        for size in range(1, most_words + 1):
            starts, ends = self.runs(size)
            prints = (sums[ends] - sums[starts]) * power[n - starts]
            yield size, starts, ends, (prints ^ (prints >> np.uint64(32))) & np.uint64(2**bits - 1)


def _by_language(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[tuple[str, Block]]:
    held: dict[str, list[np.ndarray]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            part = tidied(text)
            held.setdefault(lang, []).append(part)
            size += len(part)
            if size > block_bytes:
                yield from ((k, Block(texts)) for k, texts in held.items())
                held, size = {}, 0
    yield from ((k, Block(texts)) for k, texts in held.items())


def frequent_fingerprints(docs: DataFrame, most_words: int, least: int, bits: int) -> DataFrame:
    """``print, n`` of the fingerprints that all runs of up to ``most_words``
    words have ``least`` times or more together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, block in _by_language(batches, BLOCK_BYTES):
            for _, _, _, prints in block.fingerprints(most_words, bits):
                known, n = np.unique(prints, return_counts=True)
                yield pd.DataFrame({"print": known.view(np.int64), "n": n})

    # Dealt out before they are added up: most fingerprints are found once, so adding up twice saves nothing.
    counted = docs.mapInPandas(count, "print long, n long").repartition("print")
    return counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _filter(prints: DataFrame) -> np.ndarray:
    """A bit for the last ``FILTER_BITS`` bits of every fingerprint."""
    place = F.col("print").bitwiseAND((1 << FILTER_BITS) - 1)
    words = prints.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(print & 63 as int))")).alias("bits")).toArrow()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return known


def frequent_runs(docs: DataFrame, most_words: int, least: int, bits: int = 64) -> DataFrame:
    """``lang, size, phrase, n`` for every run of up to ``most_words`` words
    found ``least`` times or more in a language; size 0 has all its words."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(_filter(frequent_fingerprints(docs, most_words, least, bits)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, block in _by_language(batches, READ_BYTES):
            yield pd.DataFrame({"lang": [lang], "size": 0, "phrase": "", "n": len(block.starts)})
            raw = block.raw.tobytes()
            for size, starts, ends, prints in block.fingerprints(most_words, bits):
                place = prints & np.uint64((1 << FILTER_BITS) - 1)
                hit = np.flatnonzero(frequent.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                found = Counter(raw[s:e] for s, e in zip(starts[hit], ends[hit]))
                yield pd.DataFrame({"lang": lang, "size": size, "phrase": np.array([p.decode() for p in found], object), "n": list(found.values())})

    counted = docs.mapInPandas(read, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return written(counted.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases-frequent")


def _part(first: Column | int, size: Column | int) -> Column:
    """The phrase's ``size`` words from word ``first`` (from 1) on."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50, bits: int = 64) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``top`` phrases.

    Words are separated by spaces and tabs and end at punctuation or a line
    break, which no phrase crosses. A phrase of 2 to ``most_words`` words is
    found ``a`` times, ``least`` or more. Of its cuts into two parts, found
    ``l`` and ``r`` times, the one with the lowest score counts, which is a
    million times a^2 / (l r), rounded down; of equal ones the first. A phrase
    is left out if a longer one that holds it is found at least
    ``inside_percent`` % as often. ``n`` counts the language's words. Equal
    scores are ordered by ``a``, then by the phrase's bytes.

    A null language is ``und``. Null and empty texts have no words. Repeated
    rows count each time. Further columns are ignored.
    """
    runs = frequent_runs(docs, most_words, least, bits)
    counts = runs.where("size > 0").select("lang", "phrase", "n")
    phrases = runs.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(sizes, lambda s: F.transform(F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: _part(i, s))))
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside_percent, F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)).alias("part"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    n_words = runs.where("size = 0").select("lang", "n")
    return join_small(ranked, n_words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
