"""Labelling review files with a model: attempts, resumption and file readers."""

import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from aislekit.operators.inference import AttemptLog
from aislekit.plans.labelling import label_reviews_job, label_with_model
from aislekit.sources.reviews import read_review_column, read_review_lines, review_lines_clean
from oracle import spark_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers don't see the tests' folder

GOOD = json.dumps({"категория": "Общие и прочие отзывы", "подкатегория": "x", "теги": []}, ensure_ascii=False)


class Client:
    """Counts its calls in a file per review and attempt. Made up for these tests:
    review n is answered well at attempt n, and review 13 stops the run."""

    def __init__(self, folder, stop):
        self.folder, self.stop = folder, stop

    def complete(self, batch, attempt):
        for review in batch["review_id"]:
            if self.stop and review == 13:
                raise SystemExit("stopped")
            with open(f"{self.folder}/{review}-{attempt}", "a") as f:
                f.write("x")
        if (batch["review_id"] == 5).any():
            raise TimeoutError("slow")
        return [GOOD if attempt == review or review > 9 else "" for review in batch["review_id"]]


def calls(folder):
    return {name: len(open(f"{folder}/{name}").read()) for name in os.listdir(folder)}


@pytest.fixture()
def labelled(spark):
    row = (1, "made-up review", "Общие и прочие отзывы", "x", ["y"])
    return spark.createDataFrame([row], "review_id long, text string, category string, subcategory string, tags array<string>")


def test_every_review_is_asked_until_a_reply_is_usable(spark, labelled, scratch):
    os.mkdir(f"{scratch}/asked")
    reviews = spark.createDataFrame([(i, f"made-up {i}") for i in (1, 2, 3, 4, 5)], "review_id long, text string")
    folder = f"{scratch}/asked"
    got = {r.review_id: (r.status, r.attempts, r.error) for r in label_with_model(reviews, labelled, lambda: Client(folder, False), f"{scratch}/out", task_rows=1).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: ("labelled", 1), 2: ("labelled", 2), 3: ("labelled", 3), 4: ("failed", 3), 5: ("failed", 3)}
    assert got[1][2] is None and "slow" in got[5][2] and got[4][2]
    written = spark.read.json(f"{scratch}/out/labelled").count(), spark.read.json(f"{scratch}/out/failed").count()
    assert written == (3, 2)
    before = calls(folder)
    label_with_model(reviews, labelled, lambda: Client(folder, False), f"{scratch}/out", task_rows=1)
    assert calls(folder) == before  # a second run asks nothing
    changed = reviews.where("review_id < 3").withColumn("text", F.lit("another text"))
    assert label_with_model(changed, labelled, lambda: Client(folder, False), f"{scratch}/out").count() == 2
    assert calls(folder)["1-1"] == 2


def test_a_stopped_run_goes_on_without_asking_again(spark, labelled, scratch):
    folder = f"{scratch}/asked"
    os.mkdir(folder)
    reviews = spark.createDataFrame([(i, f"made-up {i}") for i in range(10, 40)], "review_id long, text string").coalesce(1)
    with pytest.raises(Exception):
        label_with_model(reviews, labelled, lambda: Client(folder, True), f"{scratch}/out", task_rows=2)
    kept = {r.review_id for r in AttemptLog(f"{scratch}/out/calls").read(spark).collect()}
    assert kept and 13 not in kept
    result = label_with_model(reviews, labelled, lambda: Client(folder, False), f"{scratch}/out", task_rows=2)
    assert result.where("status = 'labelled' and attempts = 1").count() == 30
    assert all(calls(folder)[f"{review}-1"] == 1 for review in kept)


def test_lines_of_text_files_keep_their_numbers_and_ids(spark, scratch):
    for name, n in (("a", 5000), ("b", 3)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.writelines(f"{name} {i}\n" if i % 7 else " \t\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_review_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.text == f"{r.file_name[-5]} {r.line_no}" for r in rows)
    assert len(rows) == len({r.review_id for r in rows}) == 5000 - 714 + 3
    again = read_review_lines(spark, scratch).select("review_id", "text")
    assert sorted(map(tuple, again.collect())) == sorted((r.review_id, r.text) for r in rows)


def test_reviews_from_a_csv_column(spark, scratch):
    lines = ["plain", 'with "quotes", commas', "two\nlines", " ", None, "tab\t"]
    with open(f"{scratch}/reviews.csv", "w") as f:
        f.write("id,comment\n" + "".join(f'{i},"{line.replace(chr(34), chr(34) * 2)}"\n' if line else f"{i},\n" for i, line in enumerate(lines)))
    got = {r.review_id: (r.line_no, r.text) for r in read_review_column(spark, f"{scratch}/reviews.csv", "comment", "id").collect()}
    assert got == {0: (1, "plain"), 1: (2, 'with "quotes", commas'), 2: (3, "two\nlines"), 5: (6, "tab")}
    assert read_review_column(spark, f"{scratch}/reviews.csv", "comment").select("review_id").distinct().count() == 4
