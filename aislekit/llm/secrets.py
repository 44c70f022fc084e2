"""Secrets in texts, found by one automaton for all rules.

The rules' regular expressions become one nondeterministic automaton over
bytes, then a deterministic one by subset construction, then a minimal one by
merging states that behave alike. A scan reads each byte once for all rules.
A second automaton over the reversed rules finds where a match began.
"""

from __future__ import annotations

import re
import re._constants as op
import re._parser as parser
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aislekit.session import ship_package


FEW_TEXTS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` is a regular expression over ASCII that
    ends in a repeated class. A match counts when its group, or else all of
    it, has ``least`` characters. Lengths are kept out of the patterns, since
    counting multiplies an automaton's states."""

    kind: str
    pattern: str
    least: int


RULES = (
    Rule("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{8,}", 32),
    # Formats that their issuers document: hosting and chat tokens, signed web tokens.
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


@dataclass
class _Nfa:
    """Bytes that lead from a state to the next one, and free moves."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items, at: int, backwards: bool) -> int:
        """Append parsed regular-expression items after state ``at``."""
        for code, value in reversed(items) if backwards else items:
            if code is op.SUBPATTERN:
                at = self.add(value[3], at, backwards)
            elif code is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, backwards)].append(end)
                at = end
            elif code is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, backwards)
                if most is op.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.free[at] += [loop, end]
                    self.free[self.add(inner, loop, backwards)] += [loop, end]
                    at = end
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(inner, at, backwards)
                    self.free[at].append(end)
                    at = end
            else:
                end = self.state()
                self.steps[at].append((_bytes_of(code, value), end))
                at = end
        return at


def _bytes_of(code, value) -> frozenset[int]:
    if code is op.LITERAL:
        return frozenset([value])
    if code is op.RANGE:
        return frozenset(range(value[0], value[1] + 1))
    if code is op.IN:
        return frozenset().union(*(_bytes_of(*item) for item in value))
    raise ValueError(f"not supported in a rule: {code}")


@dataclass
class Automaton:
    """``classes`` maps each byte to its class; bytes that no rule tells apart
    share one. A state is given by the place of its row in ``moves``, which
    has the next state for each class. ``accepts`` has the rules that match up
    to a state, as bits; states from ``accepting`` on accept a rule."""

    classes: bytes
    moves: list[int]
    accepts: dict[int, int]
    start: int
    accepting: int


def compile_rules(patterns: list[str], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """The minimal automaton of all patterns; ``anywhere`` lets a match begin
    at any byte, otherwise only at the first."""
    nfa = _Nfa()
    start, ends = nfa.state(), {}
    for rule, pattern in enumerate(patterns):
        first = nfa.state()
        nfa.free[start].append(first)
        ends[nfa.add(list(parser.parse(pattern)), first, backwards)] = 1 << rule

    def closed(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if nfa.steps[s] or s in ends)

    # Bytes that no rule tells apart form one class.
    sets = list({chars for steps in nfa.steps for chars, _ in steps})
    signature = [tuple(b in chars for chars in sets) for b in range(256)]
    classes = {sig: k for k, sig in enumerate(dict.fromkeys(signature))}
    sample = [signature.index(sig) for sig in classes]

    again = closed([start]) if anywhere else frozenset()
    subsets = {closed([start]): 0}
    table: list[list[int]] = []
    for subset in (found := list(subsets)):
        row = []
        for b in sample:
            after = closed([to for s in subset for chars, to in nfa.steps[s] if b in chars]) | again
            if after not in subsets:
                subsets[after] = len(subsets)
                found.append(after)
            row.append(subsets[after])
        table.append(row)
    accepts = np.array([sum({ends[s] for s in subset if s in ends}) for subset in found])

    # States are alike while they accept the same rules and lead to alike states.
    moves, alike = np.array(table), np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([alike, alike[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == alike.max():
            break
        alike = finer
    _, member = np.unique(alike, return_index=True)
    order = np.argsort(accepts[member] > 0, kind="stable")
    number = np.argsort(order)
    width = len(sample)
    rows = [width * k for k in range(len(order))]
    kept = accepts[member[order]].tolist()
    return Automaton(
        bytes(classes[sig] for sig in signature),
        [rows[v] for v in number[alike][moves[member[order]]].ravel().tolist()],
        dict(zip(rows, kept)),
        rows[number[alike[0]]],
        width * kept.count(0),
    )


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.forward = compile_rules([r.pattern for r in rules])
        self.back = [compile_rules([r.pattern], anywhere=False, backwards=True) for r in rules]
        self.moves = np.array(self.forward.moves)
        # Blanks on end match no rule from its end backwards: they lead to the state without a way out.
        self.dead = [b.moves[b.moves[b.start + b.classes[10]] + b.classes[10]] for b in self.back]
        self.whole = [re.compile(r.pattern.encode()) for r in rules]

    def _start(self, rule: int, data: bytes, end: int, floor: int) -> int:
        """Where the leftmost match that ends at ``end`` begins, not before ``floor``."""
        automaton, start = self.back[rule], -1
        state = automaton.start
        for at in range(end - 1, floor - 1, -1):
            state = automaton.moves[state + automaton.classes[data[at]]]
            if state >= automaton.accepting:
                start = at
            elif state == self.dead[rule]:
                break
        return start

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` in code points, by start, then in the order
        of the rules. Matches of one rule don't overlap; the leftmost counts."""
        data = (text or "").encode("utf-8", "replace")
        ends = self._match_ends(data)
        found, floors = [], [0] * len(self.rules)
        for rule, end in ends:
            start = self._start(rule, data, end, floors[rule])
            if start < 0:
                continue
            floors[rule] = end
            match = self.whole[rule].match(data, start, end)
            if len(match[match.lastindex or 0]) >= self.rules[rule].least:
                found.append((start, rule, end))
        if not found:
            return []
        plain = len(data) == len(text)
        place = (lambda at: at) if plain else (lambda at: len(data[:at].decode("utf-8")))
        return [(place(start), place(end), self.rules[rule].kind) for start, rule, end in sorted(found)]

    def suspects(self, texts: list[str | None]) -> np.ndarray:
        """Which texts reach an accepting state. The automaton reads the n-th
        byte of all texts together; the last few, longest texts are left to
        ``spans``, since a step for them costs as much as one for thousands."""
        data = [(t or "").encode("utf-8", "replace").translate(self.forward.classes) for t in texts]
        size = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-size, kind="stable")
        raw = np.frombuffer(b"".join(data), np.uint8)
        begin = (np.cumsum(size) - size)[order]
        state, found = np.full(len(data), self.forward.start), np.zeros(len(data), bool)
        longer = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
        for at, live in enumerate(longer.tolist()):
            if live < FEW_TEXTS:
                found[:live] = True
                break
            state[:live] = now = self.moves[state[:live] + raw[begin[:live] + at]]
            found[:live] |= now >= self.forward.accepting
        out = np.zeros(len(data), bool)
        out[order] = found
        return out

    def _match_ends(self, data: bytes) -> list[tuple[int, int]]:
        """``(rule, end)`` of every longest match, in one pass over the bytes."""
        moves, accepts, accepting = self.forward.moves, self.forward.accepts, self.forward.accepting
        ends, state, open_rules = [], self.forward.start, 0
        for at, byte in enumerate(data.translate(self.forward.classes)):
            state = moves[state + byte]
            if state >= accepting or open_rules:
                now = accepts[state]
                ends += [(r, at) for r in range(len(self.rules)) if (open_rules & ~now) >> r & 1]
                open_rules = now
        return ends + [(r, len(data)) for r in range(len(self.rules)) if open_rules >> r & 1]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``start, end, kind`` (code
    points, end exclusive), for every row; null and empty texts have none.
    Further columns are ignored."""
    ship_package(docs.sparkSession)
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = scanner.value.suspects(batch["text"].tolist())
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in scanner.value.spans(t)] if h else [] for t, h in zip(batch["text"], held)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, secrets array<struct<start: long, end: long, kind: string>>")
