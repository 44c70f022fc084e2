"""Tags of a taxonomy that is too large to inline."""

import json
import random

import pytest

from aislekit.operators import labels as L
from aislekit.plans.labelling import _replies, _taxonomy
from oracle import spark_rows


@pytest.mark.parametrize("preset", [L.repair_basic, L.repair_notebook, L.repair_advanced])
def test_joined_tags_equal_inlined_ones(spark, sf001, preset):
    tax, replies = _taxonomy(spark, sf001), _replies(spark, sf001)
    odd = [(-k, 1, json.dumps({"теги": tags}, ensure_ascii=False)) for k, tags in enumerate((["", "к", "К", "к"], [], ["нет такого тега 🙂"], ["Позитив и негатив", "позитив"]), 1)]
    replies = replies.select("review_id", "attempt", "reply").union(spark.createDataFrame(odd * 2, "review_id long, attempt int, reply string"))
    joined = L.Taxonomy.collect(tax, inline_tags=1)
    assert joined.tag_table is not None and not joined.tags
    assert spark_rows(preset(replies, joined)) == spark_rows(preset(replies, L.Taxonomy.collect(tax)))


def test_a_hundred_thousand_tags(spark):
    rng = random.Random(8)
    known = [f"метка {i:06}" for i in range(100_000)]
    tax = spark.createDataFrame([("tag", t, i) for i, t in enumerate(known, 1)] + [("category", "c", 1)], "kind string, label string, rank int")
    asked = [[rng.choice(known), f"МЕТКА {i:06} и ещё", f"{i:06}", "другое"] for i in range(2000)]
    replies = spark.createDataFrame([(i, 1, json.dumps({"категория": "c", "теги": t})) for i, t in enumerate(asked)], "review_id long, attempt int, reply string")
    got = {r.review_id: r.tags for r in L.repair_advanced(replies, L.Taxonomy.collect(tax)).collect()}
    assert got == {i: [t[0], known[i], known[i]] for i, t in enumerate(asked)}
