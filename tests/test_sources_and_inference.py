"""Review sources, provider formats and batch inference with retries, on
rows built by the test."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

import pytest

from aislekit.functions.replies import reply_is_usable
from aislekit.operators import labels as L
from aislekit.operators.inference import infer_with_retry
from aislekit.operators.providers import PROVIDERS, REPLY_PATHS, request_body, reply_text
from aislekit.sources.reviews import json_documents, review_json_items, review_lines_clean, salvage_annotations

GOOD = '{"категория": "a", "подкатегория": "b", "теги": ["c"]}'

# The scripted model below runs in Python workers, which cannot import this
# test module; ship its code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_review_lines_clean(spark):
    rows = [(1, "f", 1, "  текст\t\r"), (2, "f", 2, "  \t "), (3, "f", 3, "same"), (4, "f", 4, "same"), (5, "f", 5, "😀 Latin ok  ")]
    df = spark.createDataFrame(rows, "review_id long, file_name string, line_no long, line string")
    got = {r["review_id"]: r["text"] for r in review_lines_clean(df).collect()}
    assert got == {1: "текст", 3: "same", 4: "same", 5: "😀 Latin ok"}


def test_json_items(spark):
    docs = [
        ("a.json", json.dumps(["  первый ", "", {"x": 1}], ensure_ascii=False)),
        ("b.json", json.dumps([{"отзыв": "второй", "id": 1}, {"id": 2}, {"отзыв": " третий "}], ensure_ascii=False)),
        ("c.json", '{"отзыв": "не список"}'),
        ("d.json", '["a"] trailing'),
    ]
    df = spark.createDataFrame(docs, "file_name string, doc string")
    got = sorted(tuple(r) for r in review_json_items(df).collect())
    assert got == [
        ("a.json", 0, "первый"),
        ("a.json", 2, '{"x":1}'),
        ("b.json", 0, "второй"),
        ("b.json", 1, '{"id":2}'),
        ("b.json", 2, "третий"),
        ("c.json", 0, '{"отзыв": "не список"}'),
        ("d.json", 0, '["a"] trailing'),
    ]


def test_salvage_skips_broken_objects(spark, scratch):
    # A damaged file made up for the test: the second object is cut short and
    # the fourth uses single quotes.
    text = (
        '[{"отзыв": "one", "категория": "A", "теги": ["x"]},\n'
        '{"отзыв": "two", "категория": "B",\n'
        '{"отзыв": "three", "категория": "C", "теги": []},\n'
        "{'отзыв': 'four'},\n"
        '{"отзыв": "five", "подкатегория": "S"}]'
    )
    path = f"{scratch}/labelled.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    got = [(r["pos"], r["text"], r["category"]) for r in salvage_annotations(json_documents(spark, path)).orderBy("pos").collect()]
    assert got == [(0, "one", "A"), (1, "three", "C"), (3, "five", None)]


def test_request_bodies(spark):
    df = spark.createDataFrame([(1, 'Отзыв "в кавычках"\nвторая строка')], "review_id long, prompt string")
    for name, p in PROVIDERS.items():
        body = json.loads(df.select(request_body("prompt", name, max_tokens=300)).first()[0])
        text = body.get("prompt") or body["messages"][0]["content"]
        assert text == 'Отзыв "в кавычках"\nвторая строка'
        if p.wire_format == "generate":
            assert body["options"] == {"temperature": 0.1, "top_p": 0.9, "num_predict": 300} and body["stream"] is False
        elif p.wire_format == "chat":
            assert body["max_tokens"] == 300 and "top_p" not in body
        elif p.wire_format == "webui":
            assert body["max_new_tokens"] == 300
        else:
            assert body["n_predict"] == 300


def test_reply_extraction_round_trip(spark):
    replies = ['a "quoted"\nline', "кириллица 😀", "", None]
    bodies = []
    for i, r in enumerate(replies):
        bodies += [
            (i, "generate", json.dumps({"response": r, "done": True}, ensure_ascii=False)),
            (i, "chat", json.dumps({"choices": [{"message": {"content": r}}]})),
            (i, "webui", json.dumps({"results": [{"text": r}]})),
            (i, "completion", json.dumps({"content": r})),
        ]
    bodies.append((9, "chat", json.dumps({"choices": []})))
    df = spark.createDataFrame(bodies, "i int, provider string, body string")
    got = {(r["i"], r["provider"]): r["t"] for r in df.select("i", "provider", reply_text("body", F.col("provider")).alias("t")).collect()}
    for i, r in enumerate(replies):
        for fmt in REPLY_PATHS:
            assert got[(i, fmt)] == r
    assert got[(9, "chat")] is None


class ScriptedModel:
    """Made-up replies for the test: review 1 fails twice then answers, review
    2 never gives a usable reply, review 3 answers at once, review 4's calls
    raise."""

    def complete(self, batch, attempt):
        out = []
        for rid in batch["review_id"]:
            if rid == 1:
                out.append([None, "{'категория': 'x'}", "ok: " + GOOD][attempt - 1])
            elif rid == 2:
                out.append("{")
            elif rid == 3:
                out.append(GOOD)
            else:
                raise ConnectionError("made-up outage")
        return out


def test_inference_retry(spark):
    df = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "review_id long, prompt string")
    got = {r["review_id"]: (r["attempts"], r["error"]) for r in infer_with_retry(df, ScriptedModel, retry_delay_s=0).collect()}
    assert got == {1: (3, None), 2: (3, "unparsable"), 3: (1, None)}
    failing = spark.createDataFrame([(4, "p4")], "review_id long, prompt string")
    row = infer_with_retry(failing, ScriptedModel, retry_delay_s=0).first()
    assert row["attempts"] == 3 and row["error"].startswith("call_failed")


class FadingModel:
    """Made-up replies for the test: one damaged reply, then nothing."""

    def complete(self, batch, attempt):
        return ["{" if attempt == 1 else None] * len(batch)


def test_empty_attempt_keeps_earlier_reply(spark):
    df = spark.createDataFrame([(1, "p1")], "review_id long, prompt string")
    row = infer_with_retry(df, FadingModel, retry_delay_s=0).first()
    assert (row["reply"], row["attempts"], row["error"]) == ("{", 3, "unparsable")


def test_retry_rule_agrees_with_parser(spark, data_root):
    replies = spark.read.parquet(f"{data_root}/sf0.01/model_replies.parquet")
    parsed = {(r["review_id"], r["attempt"]): r["ok"] for r in L.reply_parse(replies).collect()}
    for r in replies.collect():
        assert reply_is_usable(r["reply"]) == parsed[(r["review_id"], r["attempt"])]


def test_read_review_lines(spark, scratch):
    from aislekit.sources.reviews import read_review_lines

    with open(f"{scratch}/drop_1.txt", "w", encoding="utf-8") as fh:
        fh.write("Первый отзыв\n\n   \nВторой\t\r\nпоследний без перевода строки")
    got = sorted(r["text"] for r in read_review_lines(spark, f"{scratch}/drop_1.txt").collect())
    assert got == sorted(["Первый отзыв", "Второй", "последний без перевода строки"])


def test_json_list_too_large_to_parse_fails_with_its_name(spark):
    from aislekit.sources.reviews import review_json_items

    # A list cut short stands for one that is too large, with a bound to match.
    docs = spark.createDataFrame([("big.json", ' ["a", "b"')], "file_name string, doc string")
    assert [r["text"] for r in review_json_items(docs).collect()] == ['["a", "b"']
    with pytest.raises(Exception, match="big.json"):
        review_json_items(docs, parsed_bytes=4).collect()
