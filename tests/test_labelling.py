"""Labelling checked against a plain-Python rendering of the same rules,
applied to every recorded reply of the test tables (sf0.01 and the odd
copy), plus hand-made replies."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from aislekit.operators import labels as L
from aislekit.plans import labelling as LB
from aislekit.sources.tables import read_table

CAT, SUB, TAGS = "категория", "подкатегория", "теги"


# --- Brute-force rules ---------------------------------------------------------


def py_taxonomy(rows, category_needs_text=True):
    occ = []
    for r in sorted(rows, key=lambda r: r["review_id"]):
        if r["category"] is not None and (r["text"] is not None or not category_needs_text):
            occ.append(("category", r["category"], r["review_id"], 0))
        if r["subcategory"] is not None:
            occ.append(("subcategory", r["subcategory"], r["review_id"], 0))
        for i, t in enumerate(r["tags"] or []):
            if t:
                occ.append(("tag", t, r["review_id"], i))
    out = {}
    for kind in ("category", "subcategory", "tag"):
        n, first = Counter(), {}
        for k, label, rid, pos in occ:
            if k == kind:
                n[label] += 1
                first.setdefault(label, (rid, pos))
        ranked = sorted(n, key=lambda x: (-n[x], first[x]))
        out[kind] = ranked
    return out


def strict(text):
    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError
        return dict(pairs)

    def const(name):
        raise ValueError

    try:
        v = json.loads(text, object_pairs_hook=hook, parse_constant=const)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def py_parse(reply, span, trim_labels, trim_tags):
    if reply is None:
        return None
    if span == "objects":
        obj = next((o for o in (strict(c) for c in re.findall(r"\{[^{}]*\}", reply)) if o is not None), None)
    else:
        m = re.search(r"\{.*\}", reply, re.S)
        obj = strict(m.group(0)) if m else None
    if obj is None:
        return None
    for k in (CAT, SUB):
        if k in obj and not isinstance(obj[k], str):
            return None
    cat, sub = obj.get(CAT, ""), obj.get(SUB, "")
    if trim_labels:
        cat, sub = cat.strip(), sub.strip()
    tags = obj.get(TAGS, [])
    tags = [t for t in tags if isinstance(t, str)] if isinstance(tags, list) else []
    if trim_tags:
        tags = [t.strip() for t in tags]
    return cat, sub, tags


def kw(label, rules, default):
    low = label.lower()
    for words, result in rules:
        if any(w in low for w in words):
            return result
    return default


def py_advanced(reply, tax):
    p = py_parse(reply, "objects", True, True)
    if p is None:
        return None
    cat, sub, tags = p
    if cat not in tax["category"]:
        cat = kw(cat, L.CATEGORY_RULES, L.GENERAL)
    if sub not in tax["subcategory"]:
        if cat in L.SUBCATEGORY_RULES:
            rules, default = L.SUBCATEGORY_RULES[cat]
            sub = kw(sub, rules, default)
        else:
            sub = tax["subcategory"][0]
    out = []
    for t in tags:
        if t in tax["tag"]:
            out.append(t)
        elif t == "":
            continue
        else:
            match = next((k for k in tax["tag"] if t.lower() in k.lower() or k.lower() in t.lower()), None)
            if match is not None:
                out.append(match)
    if not out:
        out = ["позитив" if any(s in cat.lower() for s in L.POSITIVE_STEMS) else "негатив"]
    return cat, sub, out[:5]


def py_basic(reply, tax):
    p = py_parse(reply, "outer", False, False)
    if p is None:
        return None
    cat, sub, tags = p
    if cat not in tax["category"]:
        cat = L.GENERAL
    if sub not in tax["subcategory"]:
        sub = L.POSITIVE_GENERAL if cat == L.GENERAL else tax["subcategory"][0]
    tags = [t for t in tags if t in tax["tag"]] or ["общий"]
    return cat, sub, tags


def py_notebook(reply, tax):
    p = py_parse(reply, "outer", True, False)
    if p is None:
        return None
    cat, sub, tags = p
    if cat not in tax["category"]:
        cat = L.GENERAL
    if sub not in tax["subcategory"]:
        sub = L.POSITIVE_GENERAL
    tags = [t for t in tags if t in tax["tag"]][:4] or ["общий"]
    return cat, sub, tags


def as_map(df):
    out = {}
    for r in df.collect():
        out[(r["review_id"], r["attempt"])] = (r["category"], r["subcategory"], list(r["tags"])) if r["ok"] else None
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    labelled = [r.asDict() for r in read_table(spark, base, "labelled_reviews").collect()]
    replies = read_table(spark, base, "model_replies")
    return base, labelled, replies, {(r["review_id"], r["attempt"]): r["reply"] for r in replies.collect()}


def test_taxonomy_ranks(spark, tables):
    base, labelled, _, _ = tables
    want = py_taxonomy(labelled)
    got = {k: [] for k in want}
    for r in LB.taxonomy_job(spark, base).orderBy("kind", "rank").collect():
        got[r["kind"]].append(r["label"])
    assert got == want


@pytest.mark.parametrize(
    "preset,py,needs_text",
    [("advanced", py_advanced, True), ("basic", py_basic, False), ("notebook", py_notebook, True)],
)
def test_presets_match_rules(spark, tables, preset, py, needs_text):
    base, labelled, replies, raw = tables
    tax_rows = py_taxonomy(labelled, needs_text)
    tax = L.Taxonomy(*(tuple(tax_rows[k]) for k in ("category", "subcategory", "tag")))
    fn = {"advanced": L.repair_advanced, "basic": L.repair_basic, "notebook": L.repair_notebook}[preset]
    got = as_map(fn(replies, tax))
    want = {k: (lambda x: None if x is None else (x[0], x[1], list(x[2])))(py(v, tax_rows)) for k, v in raw.items()}
    bad = {k: (got[k], want[k]) for k in want if got.get(k) != want[k]}
    assert not bad, list(bad.items())[:3]


def test_reply_parse_matches_rules(spark, tables):
    base, _, replies, raw = tables
    got = as_map(L.reply_parse(replies))
    want = {k: (lambda p: None if p is None else (p[0], p[1], list(p[2])))(py_parse(v, "objects", True, True)) for k, v in raw.items()}
    assert got == want


HAND_MADE = [
    # Replies made up for the test: prose around an object, two objects, an
    # empty object, single quotes, a numeric tag, a cut-off object,
    # duplicate keys, a non-string category.
    (1, 1, 'Ответ:\n{"категория": "Поддержка", "подкатегория": "x", "теги": ["чат", 5, " "]}\nВсё.'),
    (2, 1, '{"категория": "a"} и ещё {"категория": "b"}'),
    (3, 1, "{}"),
    (4, 1, "{'категория': 'a'}"),
    (5, 1, '{"категория": "a", "теги": [1, 2]}'),
    (6, 1, '{"категория": "Проблемы в работе'),
    (7, 1, '{"категория": "a", "категория": "b"}'),
    (8, 1, '{"категория": 7}'),
    (9, 1, ""),
    (10, 1, None),
]


def test_hand_made_replies(spark):
    df = spark.createDataFrame(HAND_MADE, "review_id long, attempt int, reply string")
    tax_rows = {"category": ["Работа службы поддержки"], "subcategory": ["Чат"], "tag": ["чат поддержки", "чат"]}
    tax = L.Taxonomy(*(tuple(tax_rows[k]) for k in ("category", "subcategory", "tag")))
    got = as_map(L.repair_advanced(df, tax))
    for rid, att, reply in HAND_MADE:
        want = py_advanced(reply, tax_rows)
        assert got[(rid, att)] == (None if want is None else (want[0], want[1], want[2])), rid
    assert got[(3, 1)] is not None and got[(7, 1)] is None and got[(8, 1)] is None
    basic = as_map(L.repair_basic(df, tax))
    assert basic[(2, 1)] is None  # the outer span of two objects is not one object


def test_label_reviews_law(spark, sf001):
    result = LB.label_reviews_job(spark, sf001)
    rows = {r["review_id"]: r for r in result.collect()}
    clean = LB.review_lines_clean_job(spark, sf001).count()
    assert len(rows) == clean
    for r in rows.values():
        if r["status"] == "labelled":
            assert r["error"] is None and r["category"] is not None and 1 <= len(r["tags"]) <= 5
        else:
            assert r["error"] == ("no_reply" if r["attempts"] == 0 else "unparsable")


def test_csv_export_round_trip(spark, sf001, scratch):
    result = LB.label_reviews_job(spark, sf001, f"{scratch}/labels")
    back = LB.export_labelled_csv(spark, result, f"{scratch}/csv")
    want = Counter(
        (r["review_id"], r["text"], r["category"], r["subcategory"], ", ".join(r["tags"]))
        for r in result.where("status = 'labelled'").collect()
    )
    assert Counter(tuple(r) for r in back.collect()) == want
