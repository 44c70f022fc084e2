"""Categories learned from labelled reviews."""

import random

import pytest

from aislekit.operators import category_model as CM
from aislekit.plans.labelling import category_model_job, review_lines_clean_job

SCHEMA = "review_id long, text string, category string"


def made_up(per_category, rng):
    """Made-up reviews; each category has a word of its own."""
    words = [f"слово{i}" for i in range(2000)]
    for k in range(5):
        for _ in range(per_category):
            text = rng.choices(words, k=rng.randrange(3, 60)) + [f"Признак{k}"]
            rng.shuffle(text)
            yield " ".join(text), f" категория {k} "


def test_a_telling_word_decides_on_held_out_reviews(spark, scratch):
    rows = [(i, *row) for i, row in enumerate(made_up(200, random.Random(6)))]
    odd = [(-1, None, "категория 0"), (-2, "text", " "), (-3, "text", None)]
    accuracy = CM.fit_and_save(spark.createDataFrame(rows + odd, SCHEMA), f"{scratch}/model")
    assert accuracy.n_held_out > 100 and accuracy.accuracy >= 0.9 and 0.15 < accuracy.most_frequent_share < 0.35
    asked = spark.createDataFrame([(1, "ПРИЗНАК3"), (2, "признак3"), (3, "🙂"), (4, "")], "review_id long, text string")
    got = {r.review_id: (r.category, r.probability) for r in CM.categorise(asked, f"{scratch}/model").collect()}
    assert got[1] == got[2] and got[1][0] == "категория 3" and len(got) == 4
    assert all(0 < p <= 1 for _, p in got.values())


def test_job_labels_every_review_alike_each_time(spark, sf0001, scratch):
    first, second = ({r.review_id: r.category for r in category_model_job(spark, sf0001, f"{scratch}/{k}").collect()} for k in "ab")
    assert first == second and len(first) == review_lines_clean_job(spark, sf0001).count()
    assert spark.read.json(f"{scratch}/a/accuracy").first()["n_held_out"] > 0


def test_without_labels_there_is_no_model(spark, scratch):
    with pytest.raises(ValueError):
        CM.fit_and_save(spark.createDataFrame([(1, None, "a")], SCHEMA), f"{scratch}/model")
