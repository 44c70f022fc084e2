"""The win-rate model: token-count features, an unpenalised logit without
intercept, its summary, and a regression forest with k-fold validation.

Features are counts of the comma-separated tokens of ``glyph_ids`` (split at
every comma, untrimmed: ' 3' and '3' are different tokens). Counting happens
per row with array functions, so encoding needs no shuffle. The vocabulary
is the distinct token set, brought to the driver; MLlib fits the logit from
the distributed feature vectors, ``forest`` grows the trees.

The logit is a binomial GLM (fractional labels in [0, 1] are allowed), fitted
by IRLS. Three checks make sure the maximiser exists and is unique, and name
the features at fault otherwise:

* collinearity: a feature whose column is a linear combination of earlier
  ones (from the Gram matrix X'X, a distributed tree aggregate);
* separation: a feature seen only in rows with rate 0 (or only with rate 1),
  which pushes its coefficient to -inf (or +inf);
* joint separation: features that do so only together, found after the fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aislekit.operators.forest import grown_trees

FEATURE_PREFIX = "g"
LABEL = "win_rate"
MAX_FEATURES = 4096  # the normal-equation solver's limit


def tokens(c: str = "glyph_ids"):
    """Parts of the id list split at every comma (null list: null)."""
    return F.split(F.col(c), ",", -1)


def token_counts(samples: DataFrame) -> DataFrame:
    """(sample_id, feature, n) for each distinct token of each sample."""
    toks = tokens()
    distinct = F.array_distinct(toks)
    counts = F.transform(distinct, lambda t: F.size(F.filter(toks, lambda x: x == t)))
    pairs = samples.select("sample_id", F.explode(F.arrays_zip(distinct.alias("t"), counts.alias("n"))).alias("p"))
    return pairs.select(
        "sample_id",
        F.concat(F.lit(FEATURE_PREFIX), F.col("p.t")).alias("feature"),
        F.col("p.n").cast("bigint").alias("n"),
    )


def vocabulary(samples: DataFrame) -> list[str]:
    """Sorted distinct tokens."""
    return sorted(r["t"] for r in samples.select(F.explode(tokens()).alias("t")).distinct().collect())


def encoder(vocab: list[str]) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")


def with_tokens(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("glyph_ids").isNotNull()).withColumn("tokens", tokens())


def feature_names(vocab: list[str]) -> list[str]:
    return [FEATURE_PREFIX + t for t in vocab]


# --- Identifiability checks -----------------------------------------------------


def gram_matrix(encoded: DataFrame) -> np.ndarray:
    vectors = MLUtils.convertVectorColumnsFromML(encoded.select("features"), "features")
    return RowMatrix(vectors).computeGramianMatrix().toArray()


def dependent_features(gram: np.ndarray, names: list[str], rel_tol: float = 1e-9) -> list[str]:
    """Features whose column adds nothing to the span of the earlier ones: a
    Cholesky factorisation of X'X in vocabulary order that skips them."""
    rest = gram.astype(float)
    bad = []
    for j, name in enumerate(names):
        if rest[j, j] <= rel_tol * max(gram[j, j], 1.0):
            bad.append(name)
        else:
            rest = rest - np.outer(rest[:, j], rest[j]) / rest[j, j]
    return bad


def separated_features(data: DataFrame) -> list[str]:
    """Features present only in rows with rate 0, or only in rows with rate 1."""
    per = data.select(F.explode("tokens").alias("t"), LABEL).groupBy("t").agg(F.max(LABEL).alias("hi"), F.min(LABEL).alias("lo"))
    return sorted(FEATURE_PREFIX + r["t"] for r in per.where((F.col("hi") <= 0) | (F.col("lo") >= 1)).collect())


def jointly_separated(fit: LogitFit, rel_tol: float = 1e-9, certain: float = 20.0) -> list[str]:
    """Features that only together tell rates of 0 from rates of 1.

    Coefficients can run to infinity only along directions that no row with a
    rate between 0 and 1 sees. Without such a direction the fit is finite. With
    one, it ran away if it calls some rate of 0 or 1 all but certain."""
    between = fit.encoded.where((F.col(LABEL) > 0) & (F.col(LABEL) < 1))
    size = len(fit.names)
    gram = np.zeros((size, size)) if between.isEmpty() else gram_matrix(between)
    values, vectors = np.linalg.eigh(gram)
    unseen = vectors[:, values <= rel_tol * max(values.max(), 1.0)]
    if unseen.shape[1] == 0:
        return []
    p = F.col("prediction")
    edge = fit.glm.transform(fit.encoded.where((F.col(LABEL) <= 0) | (F.col(LABEL) >= 1)))
    surest = edge.agg(F.min(F.least(p, 1 - p))).first()[0]
    if surest is None or surest > math.exp(-certain):
        return []
    runaway = np.abs(unseen @ (unseen.T @ np.array(fit.coefficients)))
    return [name for name, part in zip(fit.names, runaway) if part > 1e-3 * runaway.max()]


class NotIdentifiable(ValueError):
    pass


# --- Logit ----------------------------------------------------------------------


@dataclass
class LogitFit:
    names: list[str]
    model: PipelineModel
    encoded: DataFrame

    @property
    def glm(self):
        return self.model.stages[-1]

    @property
    def coefficients(self) -> list[float]:
        return list(self.glm.coefficients.toArray())


def fit_logit(samples: DataFrame, max_iter: int = 100, tol: float = 1e-12, check: bool = True) -> LogitFit:
    """Maximum-likelihood logit of the rate on token counts, no intercept."""
    data = with_tokens(samples)
    vocab = vocabulary(data)
    if len(vocab) > MAX_FEATURES:
        raise ValueError(f"{len(vocab)} distinct tokens; the logit's solver takes {MAX_FEATURES} at most")
    names = feature_names(vocab)
    cv = encoder(vocab)
    encoded = cv.transform(data)
    if check:
        dependent = dependent_features(gram_matrix(encoded), names)
        if dependent:
            raise NotIdentifiable(f"collinear features, coefficients not unique: {dependent}")
        separated = separated_features(data)
        if separated:
            raise NotIdentifiable(f"separated features, coefficients infinite: {separated}")
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        fitIntercept=False,
        regParam=0.0,
        maxIter=max_iter,
        tol=tol,
        labelCol=LABEL,
        featuresCol="features",
    )
    fit = LogitFit(names, Pipeline(stages=[cv, glm]).fit(data), encoded)
    separated = jointly_separated(fit) if check else []
    if separated:
        raise NotIdentifiable(f"features separated together, coefficients infinite: {separated}")
    return fit


def logit_coefficients(spark: SparkSession, fit: LogitFit) -> DataFrame:
    rows = list(zip(fit.names, [float(c) for c in fit.coefficients]))
    return spark.createDataFrame(rows, "feature string, coef double")


Z_975 = 1.959964


def log_likelihoods(fit: LogitFit, data: DataFrame) -> tuple[float, float]:
    """Maximised objective and the objective with every p at the mean rate."""
    pred = fit.model.transform(with_tokens(data))
    y, p = F.col(LABEL), F.col("prediction")

    def term(prob):
        return F.when(y > 0, y * F.log(prob)).otherwise(F.lit(0.0)) + F.when(y < 1, (1 - y) * F.log(1 - prob)).otherwise(F.lit(0.0))

    row = pred.agg(F.sum(term(p)).alias("ll"), F.avg(y).alias("ybar"), F.count(F.lit(1)).alias("n")).first()
    ybar, n = row["ybar"], row["n"]
    null_terms = 0.0
    if 0 < ybar:
        null_terms += ybar * math.log(ybar)
    if ybar < 1:
        null_terms += (1 - ybar) * math.log(1 - ybar)
    # The null objective needs the sum of y ln(ybar) + (1-y) ln(1-ybar), i.e. n times the mean terms.
    return float(row["ll"]), float(n * null_terms)


SUMMARY_SCHEMA = StructType(
    [StructField(c, StringType() if c == "feature" else DoubleType()) for c in ("feature", "coef", "std_err", "z", "p_value", "ci_low", "ci_high")]
)


def logit_summary(spark: SparkSession, fit: LogitFit, samples: DataFrame) -> DataFrame:
    """Coefficient table (standard errors from the inverse of X'WX at the
    optimum, two-sided normal p-values, 95% intervals) plus likelihood rows."""
    se = list(fit.glm.summary.coefficientStandardErrors)
    rows = []
    for name, b, s in zip(fit.names, fit.coefficients, se):
        z = b / s
        p = math.erfc(abs(z) / math.sqrt(2.0))
        rows.append((name, float(b), float(s), float(z), float(p), float(b - Z_975 * s), float(b + Z_975 * s)))
    ll, ll0 = log_likelihoods(fit, samples)
    rows += [
        ("_loglik", ll, None, None, None, None, None),
        ("_loglik_null", ll0, None, None, None, None, None),
        ("_pseudo_r2", 1.0 - ll / ll0, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


# --- Forest ---------------------------------------------------------------------


def forest_samples(samples: DataFrame, fold: Column) -> DataFrame:
    """Samples as the forest takes them: a bag of tokens, a fold, a rate and a hash of the id."""
    bag = F.array_join(F.array_sort("tokens"), ",")
    return with_tokens(samples).select(
        bag.alias("bag"), fold.cast("bigint").alias("fold"), F.col(LABEL).cast("double").alias("rate"), F.xxhash64("sample_id").alias("key")
    )


def fit_forest(spark: SparkSession, samples: DataFrame, num_trees: int = 100, max_depth: int | None = None, seed: int = 42) -> DataFrame:
    """Feature importances of the forest as the model notebook configures it
    (100 trees, every feature at each split, unlimited depth), ranked."""
    grown = grown_trees(forest_samples(samples, F.lit(0)), [-1], num_trees, seed, max_depth)
    gains = grown.where("token is not null").groupBy("tree", "token").agg(F.sum("value").alias("gain"))
    share = F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
    shares = {r["token"]: r["share"] for r in gains.select("token", share.alias("share")).groupBy("token").agg(F.sum("share").alias("share")).collect()}
    total = sum(shares.values()) or 1.0
    importance = {FEATURE_PREFIX + t: shares.get(t, 0.0) / total for t in vocabulary(with_tokens(samples))}
    ranked = sorted(importance, key=lambda name: (-importance[name], name))
    columns = [pa.array(ranked, pa.string()), pa.array([importance[name] for name in ranked], pa.float64()), pa.array(range(1, len(ranked) + 1), pa.int32())]
    return spark.createDataFrame(pa.table(columns, ["feature", "importance", "rank"]))


def fold_column(k: int, key: str = "sample_id"):
    """A fold number from a hash of the row key: stable across runs and
    partitionings, roughly equal folds."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(k)).cast("int")


def cross_validate_forest(
    spark: SparkSession, samples: DataFrame, k: int = 5, num_trees: int = 100, max_depth: int | None = None, seed: int = 42
) -> DataFrame:
    """R² on each held-out fold of a forest fitted on the other folds."""
    data = forest_samples(samples, fold_column(k))
    grown = grown_trees(data, list(range(k)), num_trees, seed, max_depth)
    predicted = grown.where("bag is not null").groupBy("fold", "bag").agg(F.avg("value").alias("p"))
    rate, p = F.col("rate"), F.col("p")
    folds = data.join(predicted, ["fold", "bag"], "left").groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum((rate - p) ** 2).alias("error"), (F.var_pop(rate) * F.count(rate)).alias("spread")
    )
    found = folds.collect()
    n = sum(r["n_test"] for r in found)
    r2 = lambda r: 1 - r["error"] / r["spread"] if r["spread"] and r["error"] is not None else math.nan
    rows = [{"fold": r["fold"] + 1, "n_train": n - r["n_test"], "n_test": r["n_test"], "r2": r2(r)} for r in sorted(found)]
    schema = pa.schema([("fold", pa.int32()), ("n_train", pa.int64()), ("n_test", pa.int64()), ("r2", pa.float64())])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


# Reference SQL (DuckDB) for the token counts.
TOKEN_COUNTS_SQL = """
SELECT sample_id, 'g' || t AS feature, count(*) AS n
FROM (SELECT sample_id, unnest(string_split(glyph_ids, ',')) AS t FROM rate_samples WHERE glyph_ids IS NOT NULL)
GROUP BY sample_id, t
"""
