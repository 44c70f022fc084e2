"""Rate model: token encoding laws, the logit against a NumPy Newton fit,
identifiability checks, and fold-wise validation on a planted signal."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from aislekit.operators import rates as R
from aislekit.operators.forest import grow, grown_trees
from aislekit.sources.tables import read_table

SCHEMA = "sample_id long, glyph_ids string, ability_id int, character_id int, class_id int, win_rate double"


def test_token_counts(spark):
    df = spark.createDataFrame(
        [(1, "1,1,2", 0, 0, 0, 0.5), (2, " 3,3,", 0, 0, 0, 0.1), (3, None, 0, 0, 0, 0.2)], SCHEMA
    )
    got = {(r["sample_id"], r["feature"]): r["n"] for r in R.token_counts(df).collect()}
    assert got == {(1, "g1"): 2, (1, "g2"): 1, (2, "g 3"): 1, (2, "g3"): 1, (2, "g"): 1}


def test_token_count_law(spark, sf001):
    s = read_table(spark, sf001, "rate_samples")
    parts = {r["sample_id"]: len(r["glyph_ids"].split(",")) for r in s.collect() if r["glyph_ids"] is not None}
    sums = Counter()
    for r in R.token_counts(s).collect():
        assert r["n"] >= 1
        sums[r["sample_id"]] += r["n"]
    assert dict(sums) == parts


def newton_logit(X, y, iters=100):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        step = np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_logit_matches_newton(spark, sf001):
    s = read_table(spark, sf001, "rate_samples")
    fit = R.fit_logit(s)
    rows = [r for r in s.collect() if r["glyph_ids"] is not None]
    vocab = [n[1:] for n in fit.names]
    index = {t: i for i, t in enumerate(vocab)}
    X = np.zeros((len(rows), len(vocab)))
    for i, r in enumerate(rows):
        for t in r["glyph_ids"].split(","):
            X[i, index[t]] += 1
    y = np.array([r["win_rate"] for r in rows])
    want = newton_logit(X, y)
    got = np.array(fit.coefficients)
    assert np.all(np.abs(got - want) <= np.maximum(1e-4 * np.abs(want), 1e-6))
    summary = {r["feature"]: r for r in R.logit_summary(spark, fit, s).collect()}
    p = 1 / (1 + np.exp(-X @ want))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    for j, name in enumerate(fit.names):
        assert math.isclose(summary[name]["std_err"], math.sqrt(cov[j, j]), rel_tol=1e-4)
    ll = float(np.sum(np.where(y > 0, y * np.log(p), 0) + np.where(y < 1, (1 - y) * np.log(1 - p), 0)))
    assert math.isclose(summary["_loglik"]["coef"], ll, rel_tol=1e-6)


def test_collinear_and_separated_features_are_named(spark):
    # "5" and "6" always occur together: their coefficients are not unique.
    rows = [(i, f"1,5,6,{i % 3 + 2}", 0, 0, 0, 0.3 + 0.1 * (i % 4)) for i in range(40)]
    with pytest.raises(R.NotIdentifiable, match="g6"):
        R.fit_logit(spark.createDataFrame(rows, SCHEMA))
    # "9" only occurs with rate 0: its coefficient runs to -infinity.
    rows = [(i, f"1,{i % 3 + 2}", 0, 0, 0, 0.3 + 0.1 * (i % 4)) for i in range(40)] + [(99, "1,9", 0, 0, 0, 0.0)]
    with pytest.raises(R.NotIdentifiable, match="g9"):
        R.fit_logit(spark.createDataFrame(rows, SCHEMA))


def test_features_that_separate_together_are_named(spark):
    # Each of a and b occurs with both rates, but more a than b always means 1.
    rows = [(0, "a,a,b", 1.0), (1, "a,b,b", 0.0), (2, "a,a,a,b", 1.0), (3, "b,b,b,a", 0.0), (4, "c", 0.4), (5, "c,c", 0.6)]
    samples = spark.createDataFrame([(i, t, 0, 0, 0, y) for i, t, y in rows], SCHEMA)
    with pytest.raises(R.NotIdentifiable, match=r"\['ga', 'gb'\]"):
        R.fit_logit(samples)


def test_forest_cv_planted_signal(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        k = rnd.randint(0, 4)
        toks = ["1"] * k + [str(rnd.randint(2, 6))]
        rows.append((i, ",".join(toks), 0, 0, 0, min(1.0, 0.1 + 0.2 * k + rnd.random() * 0.05)))
    df = spark.createDataFrame(rows, SCHEMA)
    cv = R.cross_validate_forest(spark, df, k=5, num_trees=10, max_depth=5).collect()
    assert len(cv) == 5 and sum(r["n_test"] for r in cv) == 300
    assert all(r["n_train"] + r["n_test"] == 300 for r in cv)
    assert min(r["r2"] for r in cv) > 0.5


def test_trees_are_the_same_however_few_samples_a_task_may_hold(spark):
    rnd = random.Random(3)
    rows = [(i, ",".join(str(rnd.randint(1, 9)) for _ in range(rnd.randint(1, 6))), 0, 0, 0, rnd.random()) for i in range(300)]
    samples = R.forest_samples(spark.createDataFrame(rows, SCHEMA), R.fold_column(2))

    def values(task_bags):
        sums = Counter()
        for r in grown_trees(samples, [0, 1], 2, 42, None, task_bags).collect():
            sums[r["fold"], r["tree"], r["token"], r["bag"]] += r["value"]
        return dict(sums)

    assert values(40) == pytest.approx(values(1000))


def test_a_deep_tree_takes_little_longer_than_its_first_levels():
    # Each split takes off the highest counts only; the other 40 tokens of a row tell nothing.
    highest = np.repeat(np.arange(1, 61), 200)
    row, feature = np.divmod(np.arange(len(highest) * 41), 41)
    count = np.where(feature == 0, highest[row], 1)
    rate = 1.5 ** highest.astype(float)

    def seconds(levels):
        began = time.process_time()
        predicted, _ = grow(row, feature, count, np.ones(len(rate)), rate, 41, levels)
        return time.process_time() - began, predicted

    few = min(seconds(2)[0] for _ in range(3))
    all_levels, predicted = min((seconds(math.inf) for _ in range(3)), key=lambda x: x[0])
    assert predicted == pytest.approx(rate)
    assert all_levels < 3 * few


def test_trees_have_no_limit_of_depth(spark):
    # Each rate is twice the one before, so that every split takes off only the highest.
    rows = [(i, ",".join(["1"] * i), 0, 0, 0, 2.0**i) for i in range(1, 61)]
    samples = R.forest_samples(spark.createDataFrame(rows * 8, SCHEMA), R.F.lit(0)).withColumn("key", R.F.xxhash64("key", R.F.rand(1)))
    asked = samples.withColumn("fold", R.F.lit(1).cast("bigint"))
    got = {r["bag"].count("1"): r["value"] for r in grown_trees(samples.unionByName(asked), [1], 1, 42, None).where("bag is not null").collect()}
    assert got == pytest.approx({i: 2.0**i for i in range(1, 61)})


def test_samples_csv_with_index_column(spark, scratch):
    from aislekit.sources.samples import read_samples_csv

    path = f"{scratch}/samples.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",sample_id,glyph_ids,ability_id,character_id,class_id,win_rate\n")
        fh.write('0,1,"1,1,2",3,4,5,0.25\n1,2,,3,4,5,1.0\n2,3," 3,",3,4,5,0.0\n')
    rows = [tuple(r) for r in read_samples_csv(spark, path).orderBy("sample_id").collect()]
    assert rows == [(1, "1,1,2", 3, 4, 5, 0.25), (2, None, 3, 4, 5, 1.0), (3, " 3,", 3, 4, 5, 0.0)]
    counts = {(r["sample_id"], r["feature"]): r["n"] for r in R.token_counts(read_samples_csv(spark, path)).collect()}
    assert counts == {(1, "g1"): 2, (1, "g2"): 1, (3, "g 3"): 1, (3, "g"): 1}
