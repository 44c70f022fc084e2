"""Licence texts inside documents, by matching statistics.

The words of all licence templates, whole licence texts among them, form one
generalised suffix automaton. As a document's words stream through it, it gives
at each word the length of the longest run that ends there and occurs in some
template, and which phrases and whole templates end there. Long runs of one
template that lie close together are chained into a span. A span labels the
document if it holds most of its template or many words of it, and no other
template covers the same place better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib import resources
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame

from aislekit.session import ship_package

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Short names of licences: a document that holds one of these phrases has its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences that open well-known licences and notices, in their own wording.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def whole_texts() -> dict[str, str]:
    """The licence texts kept beside this module, with their labels. A file is
    named for its label and version; AGPL's holds only what GPL's text lacks."""
    files = [f for f in resources.files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return {f.read_text("utf-8"): re.sub(r"(-\d.*)?\.txt$", "", f.name) for f in sorted(files, key=lambda f: f.name)}


@dataclass
class LicenceAutomaton:
    """A suffix automaton of several word sequences. A state stands for the
    runs of words that occur at the same places of the templates."""

    phrases: dict[str, str] = field(default_factory=lambda: PHRASES)
    templates: dict[str, str] = field(default_factory=lambda: TEMPLATES | whole_texts())
    least_run: int = 3  # words; shorter runs belong to no span
    most_gap: int = 3  # words between two runs of one span
    least_cover: float = 0.9  # share of a template's words that labels a document
    least_words: int = 30  # of a template also label a document, whatever their share

    def __post_init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.places, self.ending = [-1], [0], [{}], [[]]
        self.labels = [*self.phrases.values(), *self.templates.values()]
        self.words = [words_of(t) for t in [*self.phrases, *self.templates]]
        for number, words in enumerate(self.words):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].setdefault(number, at)
            self.ending[last].append(number)
        # A run ends with every phrase or template that a shorter run of its end is.
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.ending[state] += self.ending[self.link[state]]
        # A shorter run also ends wherever a longer one does that it is the end of.
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, at in self.places[state].items():
                self.places[self.link[state]].setdefault(number, at)

    def _new(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        self.ending.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``state`` and ``word``, made to stand for no longer run than that."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, the length of the longest run that ends there and
        occurs in a template, and the run's state."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state

    def scan(self, text: str | None) -> dict:
        """Word count, places of the phrases and spans of the templates."""
        words = words_of(text)
        phrases, spans, latest = [], [], {}
        run, run_state = 0, 0
        for end, (length, state) in enumerate(chain(self.statistics(words), [(0, 0)])):
            for number in self.ending[state]:
                size = len(self.words[number])
                if length >= size and number < len(self.phrases):
                    phrases.append({"start": end - size + 1, "end": end + 1, "label": self.labels[number]})
                elif length >= size:  # a whole template, perhaps inside a longer run of another one
                    spans.append({"number": number, "start": end - size + 1, "end": end + 1, "runs": [(0, size)]})
            if length <= run and run >= self.least_run:  # the run up to the word before goes no further
                for number, at in self.places[run_state].items():
                    if number >= len(self.phrases):
                        span = latest.get(number)
                        if span is None or end - run - span["end"] > self.most_gap:
                            span = latest[number] = {"number": number, "start": end - run, "runs": []}
                            spans.append(span)
                        span["runs"].append((at + 1 - run, at + 1))
                        span["end"] = end
            run, run_state = length, state
        return {"n_words": len(words), "phrases": phrases, "spans": self._best(spans, len(words))}

    def _best(self, spans: list[dict], n_words: int) -> list[dict]:
        """The spans that hold enough of their template, without those that
        lie by half or more in spans that hold more words."""
        for span in spans:
            span["held"], reached = 0, 0
            for start, end in sorted(span.pop("runs")):
                span["held"] += max(0, end - max(start, reached))
                reached = max(reached, end)
            span["cover"] = span["held"] / len(self.words[span["number"]])
        enough = [s for s in spans if s["cover"] >= self.least_cover or s["held"] >= self.least_words]
        taken, best = bytearray(n_words), []
        for span in sorted(enough, key=lambda s: (-s["held"], -s["cover"], s["start"])):
            start, end = span["start"], span["end"]
            if 2 * taken.count(1, start, end) < end - start:
                taken[start:end] = b"\1" * (end - start)
                best.append({"start": start, "end": end, "label": self.labels[span["number"]], "cover": span["cover"]})
        return sorted(best, key=lambda s: s["start"])


SPAN = "start: long, end: long, label: string"


def scan_licences(docs: DataFrame, automaton: LicenceAutomaton | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, phrases, spans``. Spans count
    words from 0, end exclusive; ``cover`` is the share of the template's
    words found. Null and empty texts have no words and no spans. Each row is
    scanned by itself, also one that repeats another. Further columns are
    ignored."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(automaton or LicenceAutomaton())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([known.value.scan(t) for t in batch["text"]], columns=["n_words", "phrases", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, n_words long, phrases array<struct<{SPAN}>>, spans array<struct<{SPAN}, cover: double>>"
    )
