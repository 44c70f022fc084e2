"""Rate-model jobs over a folder of tables (table ``rate_samples``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import rates as R
from aislekit.sources.tables import read_table


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rate_samples")


def token_counts_job(spark, base) -> DataFrame:
    return R.token_counts(_samples(spark, base))


def logit_fit_job(spark, base) -> DataFrame:
    return R.logit_coefficients(spark, R.fit_logit(_samples(spark, base)))


def logit_summary_job(spark, base) -> DataFrame:
    samples = _samples(spark, base)
    return R.logit_summary(spark, R.fit_logit(samples), samples)


def forest_fit_job(spark, base) -> DataFrame:
    return R.fit_forest(spark, _samples(spark, base))


def forest_cv_job(spark, base, k: int = 5) -> DataFrame:
    return R.cross_validate_forest(spark, _samples(spark, base), k)


def rate_model_job(spark, base, k: int = 5) -> DataFrame:
    """The whole job: encode, fit the logit and the forest, validate the
    forest; one long table of (model, term, value).

    The three run side by side, as the logit's many short jobs leave most cores idle."""
    samples = _samples(spark, base)
    with ThreadPoolExecutor(3) as pool:
        steps = [
            lambda: R.cross_validate_forest(spark, samples, k),
            lambda: R.fit_forest(spark, samples),
            lambda: R.logit_summary(spark, R.fit_logit(samples), samples),
        ]
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        cv, forest, summary = (step.result() for step in running)
    logit = summary.select(
        F.lit("logit").alias("model"), F.col("feature").alias("term"), F.col("coef").alias("value")
    )
    forest = forest.select(
        F.lit("forest").alias("model"), F.col("feature").alias("term"), F.col("importance").alias("value")
    )
    folds = cv.select(
        F.lit("forest_cv").alias("model"), F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("term"), F.col("r2").alias("value")
    )
    mean = cv.agg(F.avg("r2").alias("value")).select(F.lit("forest_cv").alias("model"), F.lit("mean_r2").alias("term"), "value")
    return logit.unionByName(forest).unionByName(folds).unionByName(mean)
