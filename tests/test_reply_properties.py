"""Property test: on generated replies, the Spark reply parser and the
Python retry rule agree, and the parsed labels match a plain-Python parse."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aislekit.functions.replies import json_object
from aislekit.functions.replies import reply_is_usable
from aislekit.operators import labels as L

from test_labelling import py_parse

KEYS = ["категория", "подкатегория", "теги", "x"]
label = st.text(alphabet=st.sampled_from(list("аб вг{}\"'\\, \t")), max_size=6)
value = st.one_of(label, st.integers(-3, 3), st.none(), st.lists(st.one_of(label, st.integers(0, 2)), max_size=3), st.booleans())


@st.composite
def reply(draw):
    # Replies made up for the test: prose, zero to two objects (some with
    # repeated keys, wrong types or single quotes), possibly cut off.
    parts = [draw(st.sampled_from(["", "Ответ: ", "text {", "} "]))]
    for _ in range(draw(st.integers(0, 2))):
        items = draw(st.lists(st.tuples(st.sampled_from(KEYS), value), max_size=4))
        body = ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {json.dumps(v, ensure_ascii=False)}" for k, v in items)
        obj = "{" + body + "}"
        if draw(st.booleans()) and draw(st.booleans()):
            obj = obj.replace('"', "'")
        parts.append(obj)
        parts.append(draw(st.sampled_from(["", "\n", " и ", "}"])))
    text = "".join(parts)
    if draw(st.booleans()) and text:
        text = text[: draw(st.integers(0, len(text)))]
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(reply(), min_size=40, max_size=40))
def test_parser_and_retry_rule_agree(spark, replies):
    rows = [(i, 1, r) for i, r in enumerate(replies)]
    df = spark.createDataFrame(rows, "review_id long, attempt int, reply string")
    got = {r["review_id"]: r for r in L.reply_parse(df).collect()}
    for i, text in enumerate(replies):
        want = py_parse(text, "objects", True, True)
        assert got[i]["ok"] == reply_is_usable(text) == (want is not None), text
        if want is not None:
            assert (got[i]["category"], got[i]["subcategory"], list(got[i]["tags"])) == (want[0], want[1], want[2]), text


def test_two_values_in_one_reply_are_no_object(spark):
    replies = spark.createDataFrame([('{"a": 1}, {"a": 2}',), ('{"a": 1}\n{"a": 2}',), ('{"a": 1}',)], "reply string")
    assert [r[0] for r in replies.select(json_object("reply", "outer").isNotNull()).collect()] == [False, False, True]
