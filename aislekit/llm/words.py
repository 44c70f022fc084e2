"""Word hashes of many texts at once.

A text's words are its runs of non-blank characters, with A-Z lower-cased.
Each word gets a 64-bit polynomial hash, taken from prefix sums over the UTF-8
bytes of a whole block of texts, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20  # texts are hashed in blocks of about this size; a longer text is a block of its own

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 2**64)
    both = []
    for base in (_BASE, inverse):
        row = np.full(n, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class WordBlock:
    """Hashes of the words of consecutive texts; text ``first + i`` has the
    words ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    raw: np.ndarray  # the block's bytes, one blank after each text
    ends: np.ndarray  # where each text ends in ``raw``
    hashes: np.ndarray
    bounds: np.ndarray


def _block(first: int, parts: list[bytes]) -> WordBlock:
    raw = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
    edge = np.diff(_BLANK[raw].astype(np.int8), prepend=1)
    starts, stops = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    stops = stops[stops > 0]
    size = max(BLOCK_BYTES * 2, 1 << int(len(raw)).bit_length())
    power, inverse = _powers(size)
    sums = np.cumsum(_byte_values()[raw] * power[: len(raw)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[stops - 1] - before) * inverse[starts])
    return WordBlock(first, raw, ends, hashes, np.concatenate([[0], np.searchsorted(starts, ends)]))


def word_blocks(texts: Sequence[str | None]) -> Iterator[WordBlock]:
    """The texts' word hashes, block by block; a null text has no words."""
    parts: list[bytes] = []
    held, first = 0, 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if parts and held + len(data) > BLOCK_BYTES:
            yield _block(first, parts)
            parts, held, first = [], 0, i
        parts.append(data)
        held += len(data) + 1
    if parts:
        yield _block(first, parts)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of every run of ``width`` words; a shorter
    sequence is one shingle, an empty one has none."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(total))
