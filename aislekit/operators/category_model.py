"""Review categories learned from people's labels, without a language model.

A multinomial logistic regression over the set of words that a review holds.
Words count alike however rare they are, so that a word found in most reviews
of a category outweighs chance finds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.text import ustrip

WORD_FEATURES = 1 << 16
HELD_OUT = 5  # one labelled review in so many measures the accuracy


class Accuracy(NamedTuple):
    """How the model did on reviews it hadn't seen, beside always giving the
    most frequent category; null without held-out reviews."""

    n_held_out: int
    accuracy: float | None
    most_frequent_share: float | None


def labelled_texts(labelled: DataFrame) -> DataFrame:
    """Reviews with a text and a category, without white space around it."""
    rows = labelled.select("review_id", "text", ustrip("category").alias("category"))
    return rows.where("text is not null and category <> ''")


def fit_categories(rows: DataFrame) -> PipelineModel:
    """The model of ``labelled_texts`` rows; it adds ``category`` and
    ``probability`` to reviews with a ``text``."""
    if rows.isEmpty():
        raise ValueError("no review has both a text and a category")
    # Categories as frequent as each other are numbered by name.
    numbers = StringIndexer(inputCol="category", outputCol="label").fit(rows)
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", probabilityCol="probabilities", family="multinomial", regParam=0.01, standardization=False),
        IndexToString(inputCol="prediction", outputCol="found", labels=numbers.labels),
    ]
    return Pipeline(stages=steps).fit(numbers.transform(rows))


def apply_categories(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """``review_id, category, probability`` per review."""
    found = model.transform(reviews.select("review_id", "text"))
    return found.select("review_id", F.col("found").alias("category"), F.array_max(vector_to_array("probabilities")).alias("probability"))


def fit_and_save(labelled: DataFrame, path: str) -> Accuracy:
    """Measure the accuracy on held-out reviews, then fit on all and save."""
    rows = labelled_texts(labelled)
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(HELD_OUT)) == 0
    learnt, rest = rows.where(~held_out), rows.where(held_out)
    n, right, most = rest.count(), 0, 0
    if n and not learnt.isEmpty():
        found = apply_categories(rest, fit_categories(learnt)).select("review_id", F.col("category").alias("found"))
        right = rest.join(found, "review_id").where("category = found").count()
        most = rest.groupBy("category").count().agg(F.max("count")).first()[0]
    fit_categories(rows).write().overwrite().save(path)
    return Accuracy(n, right / n if n else None, most / n if n else None)


def categorise(reviews: DataFrame, path: str) -> DataFrame:
    """Label reviews with the model saved at ``path``."""
    return apply_categories(reviews, PipelineModel.load(path))
