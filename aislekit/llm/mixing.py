"""Mixing a corpus to target weights, with soft membership in domains.

Labelled documents define domains; a classifier on their words gives every
document a probability for each. A document used at some rate then adds
expected tokens to every domain. Projected-gradient least squares finds the
rates, from 0 to a maximum, whose expected totals match the targets. A step
is one aggregation over the documents' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.storage import bounded_sample, written
from aislekit.llm.words import word_blocks
from aislekit.session import ship_package

DOMAINS = ("good", "poor", "toxic")
WORD_FEATURES = 1 << 16
MAIN_HEADROOM = 0.05  # the same where the main domain sets the size
HEADROOM = 0.01  # by which the scarcest domain's target exceeds its tokens, so that its documents reach the highest rate


def labelled_domain() -> Column:
    """The number of a labelled document's domain in ``DOMAINS``, null without labels."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).when(F.col("quality") == 0, 1)


def _word_sets(texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the distinct feature numbers of each text; feature
    0 is in every text."""
    for block in word_blocks(texts.tolist()):
        feature = (block.hashes % np.uint64(WORD_FEATURES - 1)).astype(np.int32) + 1
        for lo, hi in zip(block.bounds[:-1], block.bounds[1:]):
            yield int(hi - lo), np.concatenate([np.zeros(1, np.int32), np.unique(feature[lo:hi])])


def _shares(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, labels: DataFrame, most: int = 6_000, steps: int = 100) -> np.ndarray | None:
    """Weights of a logistic classifier (features by domains) of documents'
    sets of words, fitted on about ``most`` labelled documents at most, chosen
    by a hash of their ids. None when those are not of two domains at least."""
    ship_package(docs.sparkSession)
    labelled = labels.select("doc_id", labelled_domain().alias("domain")).where("domain is not null").dropDuplicates(["doc_id"])
    sample = docs.select("doc_id", "text").join(bounded_sample(labelled, "doc_id", most), "doc_id")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "words": [w for _, w in _word_sets(batch["text"])]})

    rows = sample.select("text", "domain").mapInPandas(words, "domain int, words array<int>").toPandas()
    if rows["domain"].nunique() < 2:
        return None
    features = np.concatenate(rows["words"].to_list())
    starts = np.cumsum([0, *rows["words"].str.len()[:-1]])
    of = np.repeat(np.arange(len(rows)), rows["words"].str.len())
    truth = np.eye(len(DOMAINS))[rows["domain"]]
    weights = np.zeros((WORD_FEATURES, len(DOMAINS)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the whole sample
        wrong = (_shares(np.add.reduceat(weights[features], starts)) - truth) / len(rows)
        slope = np.column_stack([np.bincount(features, wrong[of, k], WORD_FEATURES) for k in range(len(DOMAINS))]) + 1e-6 * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= 0.04 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights.astype(np.float32)


def domain_tokens(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id, n_tokens, p0, p1, ...`` per row: its number of words and its
    probability of each domain (equal ones without a classifier)."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(np.zeros((WORD_FEATURES, len(DOMAINS)), np.float32) if weights is None else weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(n, known.value[w].sum(axis=0)) for n, w in _word_sets(batch["text"])]
            out = pd.DataFrame(_shares(np.array([s for _, s in sets], float).reshape(-1, len(DOMAINS))))
            out.insert(0, "n_tokens", [n for n, _ in sets])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.set_axis(["doc_id", "n_tokens", *(f"p{k}" for k in range(len(DOMAINS)))], axis=1)

    columns = ", ".join(f"p{k} double" for k in range(len(DOMAINS)))
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, {columns}")


def fit_rates(members: DataFrame, weights: Mapping[str, float], most_rate: float = 1.0, main_whole: bool = False, steps: int = 30, close: float = 0.002) -> Column:
    """The rate of every row of ``domain_tokens`` as a column expression.

    The corpus is made as large as the scarcest domain allows at the highest
    rate, given its weight. With ``main_whole`` it is made so large that the
    domain of the largest weight is used whole, and scarcer ones fall short of
    their weights: for a corpus that must not shrink. Each step moves the rates against the gaps to the
    targets and puts them back between 0 and ``most_rate``; it ends when a step
    changes the totals by less than the share ``close`` and that size is met.
    """
    p = [F.col(f"p{k}") for k in range(len(DOMAINS))]
    goal = np.array([weights.get(d, 0.0) for d in DOMAINS], float)
    if set(weights) - set(DOMAINS) or goal.min() < 0 or not goal.any():
        raise ValueError(f"weights must be for {', '.join(DOMAINS)}, none negative and one positive at least")
    goal /= goal.sum()
    pairs = [(j, k) for j in range(len(p)) for k in range(j, len(p))]
    first = members.agg(*[F.sum(F.col("n_tokens") * p[j] * p[k]) for j, k in pairs], *[F.sum(F.col("n_tokens") * q) for q in p]).first()
    if not any(first):
        return F.lit(1.0)
    curve = np.zeros((len(p), len(p)))
    for (j, k), value in zip(pairs, first):
        curve[j, k] = curve[k, j] = value
    totals = np.array(first[len(pairs) :], float)
    wanted = goal > 0
    if main_whole:
        target = goal * most_rate * totals[goal.argmax()] * (1 + MAIN_HEADROOM) / goal.max()
    else:
        target = goal * (most_rate * totals[wanted] / goal[wanted]).min() * (1 + HEADROOM)
    inverse = np.linalg.inv(curve + 1e-6 * np.trace(curve) * np.eye(len(p)))
    rate = F.lit(1.0)
    for _ in range(steps):
        move = inverse @ (totals - target)
        rate = F.greatest(F.lit(0.0), F.least(F.lit(float(most_rate)), rate - sum((q * float(m) for q, m in zip(p, move)), F.lit(0.0))))
        before, totals = totals, np.array(members.agg(*[F.sum(F.col("n_tokens") * rate * q) for q in p]).first(), float)
        if np.abs(totals - before).sum() < close * target.sum():
            # Documents that are used less also add less to the scarcest domain.
            reached = goal * (totals[wanted] / goal[wanted]).min() * (1 + HEADROOM)
            if main_whole or reached.sum() > (1 - close) * target.sum():
                break
            target = reached
    return rate


def mix(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float], most_rate: float = 1.0, main_whole: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens``, a probability per domain
    (``p_good``, ...), ``rate`` and ``copies``, how often to use the document.

    ``copies`` is the rate rounded up or down by a hash of the id, so that
    totals are kept; ``main_whole`` is explained at ``fit_rates``. Null and empty texts have no tokens and take the rate of
    their probabilities. Without labels of two domains there is nothing to
    tell apart, and all rates are 1. Further columns are ignored.
    """
    classifier = fit_domains(docs, labels)
    members = written(domain_tokens(docs, classifier), "mixing-members")
    rate = F.lit(1.0) if classifier is None else fit_rates(members, weights, most_rate, main_whole)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    named = [F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(DOMAINS)]
    return members.withColumn("rate", rate).select("doc_id", "n_tokens", *named, "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
