"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed them. A byte's code length comes from the
longest known context; where the byte never followed that context, an escape
is paid and the next shorter one is asked, down to a uniform code. Counts are
frozen after training. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.session import ship_package

ORDER = 4  # context bytes
BLOCK_BYTES = 1 << 19
UNKNOWN = "und"


@dataclass
class ContextTree:
    """For each context length: the known (context, byte) keys with their code
    lengths in bits, and the known contexts with the bits of an escape."""

    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _keys(raw: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number."""
    keys = raw.astype(np.uint64)
    for back in range(1, order + 1):
        keys[back:] |= raw[:-back].astype(np.uint64) << np.uint64(8 * back)
    return keys


def context_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """The tree of (context, byte) keys of full length with their counts. Of a
    context seen n times before d different bytes, byte b has probability
    count(b) / (n + d) and the escape d / (n + d)."""
    tree = ContextTree([], [], [], [])
    for order in range(ORDER + 1):
        keys, place = np.unique(grams & np.uint64(256 ** (order + 1) - 1), return_inverse=True)
        n = np.bincount(place, weights=counts, minlength=len(keys))
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, different = np.bincount(of, weights=n), np.bincount(of)
        tree.grams.append(keys)
        tree.bits.append(np.log2((total + different)[of] / n))
        tree.contexts.append(contexts)
        tree.escapes.append(np.log2((total + different) / different))
    return tree


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return place, known[place] == keys


def code_lengths(tree: ContextTree, keys: np.ndarray) -> np.ndarray:
    """Bits that the tree spends on the last byte of each key."""
    bits = np.full(len(keys), np.nan)
    spent = np.zeros(len(keys))
    open_keys = np.arange(len(keys))
    for order in range(ORDER, -1, -1):
        part = keys[open_keys] & np.uint64(256 ** (order + 1) - 1)
        place, known = _find(tree.grams[order], part)
        bits[open_keys[known]] = spent[open_keys[known]] + tree.bits[order][place[known]]
        open_keys, part = open_keys[~known], part[~known]
        place, known = _find(tree.contexts[order], part >> np.uint64(8))
        spent[open_keys[known]] += tree.escapes[order][place[known]]
    bits[open_keys] = spent[open_keys] + 8.0
    return bits


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(p) for p in parts])
    ends = np.cumsum(size)
    return _keys(np.frombuffer(b"".join(parts), np.uint8), ORDER), np.column_stack([ends - size + ORDER, ends])


def _key_blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of consecutive texts' bytes, lower-cased in ASCII, and where
    each text starts and ends. ``ORDER`` blanks stand before each text, so that
    no byte's context reaches into another text."""
    parts: list[bytes] = []
    held = 0
    for text in texts:
        data = b" " * ORDER + (text.encode("utf-8", "replace").lower() if isinstance(text, str) else b"")
        if parts and held + len(data) > BLOCK_BYTES:
            yield _joined(parts)
            parts, held = [], 0
        parts.append(data)
        held += len(data)
    if parts:
        yield _joined(parts)


def train(docs: DataFrame, per_language: int = 400) -> dict[str, ContextTree]:
    """One tree per value of ``lang``, from at most ``per_language`` whole
    texts each, chosen by a hash of their ids."""
    labelled = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    part = F.xxhash64(F.lit("language"), "doc_id")  # evenly over all 64-bit numbers
    chosen = F.lit(False)
    for lang, n in sizes.items():
        within = F.lit(True) if n <= per_language else part < (per_language << 64) // n - (1 << 63)
        chosen = chosen | ((F.col("lang") == lang) & within)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for keys, spans in _key_blocks(group["text"].tolist()):
                    grams, n = np.unique(np.concatenate([keys[lo:hi] for lo, hi in spans]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    counted = labelled.where(chosen).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    grams = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: context_tree(g["gram"].to_numpy().astype(np.uint64), g["n"].to_numpy()) for lang, g in sorted(grams.groupby("lang"))}


def identify(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """``doc_id, lang_pred, score`` per row: the language that codes the whole
    text in the fewest bits, and its weight among all languages, where each
    1/8 bit a byte more halves a language's weight.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything when no tree was trained. Columns besides ``doc_id`` and
    ``text`` are never read.
    """
    ship_package(docs.sparkSession)
    names = np.array([*trees, UNKNOWN], object)
    known = docs.sparkSession.sparkContext.broadcast(list(trees.values()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = np.full(len(batch), len(names) - 1)
            share = np.zeros(len(batch))
            readable = (batch["text"].notna() & (len(names) > 1)).to_numpy()
            lengths = []
            for keys, spans in _key_blocks(batch["text"][readable]):
                keys, place = np.unique(keys, return_inverse=True)
                size = spans[:, 1] - spans[:, 0]
                total = lambda bits: np.add.reduceat(bits, spans.ravel()[:-1])[::2]  # every other span lies between texts
                lengths.append(np.stack([total(code_lengths(t, keys)[place]) / size for t in known.value], axis=1))
            if lengths:
                bits = np.concatenate(lengths)
                best[readable] = bits.argmin(axis=1)
                share[readable] = 1 / np.exp2(8 * (bits.min(axis=1)[:, None] - bits)).sum(axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": share})

    kind = docs.schema["doc_id"].dataType.simpleString()
    with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select("doc_id", with_letters).mapInPandas(score, f"doc_id {kind}, lang_pred string, score double")
