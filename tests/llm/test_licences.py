"""Licence texts and notices, whole and in part."""

import random

import pytest

from aislekit.llm.licences import LicenceAutomaton, whole_texts, words_of

NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)


@pytest.fixture(scope="module")
def automaton():
    return LicenceAutomaton()


def labels(automaton, text):
    return [s["label"] for s in automaton.scan(text)["spans"]]


def test_every_whole_text_has_its_own_label(automaton):
    for text, label in whole_texts().items():
        spans = automaton.scan(f"Our product's terms follow. {text} Thanks for reading all of it!")["spans"]
        assert [(s["label"], s["cover"]) for s in spans] == [(label, 1.0)]


def test_notices_and_parts_are_told_apart(automaton):
    for name, label in {"General": "gpl", "Lesser General": "lgpl", "Affero General": "agpl"}.items():
        assert labels(automaton, NOTICE.format(name)) == [label]
        assert labels(automaton, NOTICE.format(name).split(" as published")[0]) == [label]
    texts = {label: text for text, label in whole_texts().items()}
    assert labels(automaton, texts["mit"][texts["mit"].index("THE SOFTWARE IS") :]) == ["mit"]
    commented = "\n".join(f" * {line}" for line in texts["zlib"].split("\n"))
    assert labels(automaton, f"{texts['mit']}\n/*\n{commented}\n*/ int main() {{}} {texts['bsd']}") == ["mit", "zlib", "bsd"]
    assert labels(automaton, "You may use the software under the terms of this agreement, and the public can copy it.") == []


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        make = lambda n: " ".join(rng.choice("abc") for _ in range(n))
        templates = {make(rng.randrange(1, 12)): "x" for _ in range(3)}
        padded = [f" {t} " for t in templates]
        words = [w.decode() for w in words_of(make(40))]
        longest = [max(k for k in range(i + 2) if k == 0 or any(f" {' '.join(words[i + 1 - k : i + 1])} " in t for t in padded)) for i in range(40)]
        found = LicenceAutomaton(phrases={}, templates=templates).statistics([w.encode() for w in words])
        assert [length for length, _ in found] == longest


def test_many_licences_in_one_long_text(automaton):
    text = next(t for t, label in whole_texts().items() if label == "mit")
    spans = automaton.scan(f"{text} And here come four more words. " * 2000)["spans"]
    assert len(spans) == 2000 and {s["label"] for s in spans} == {"mit"}
    assert automaton.scan(None) == automaton.scan("") == {"n_words": 0, "phrases": [], "spans": []}
