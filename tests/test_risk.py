"""Scorecard: the fit against a direct Newton solution, the split's guarantees,
and the ranked statistics against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.functions.ordering import cumulative_sums, number_rows
from loanscope.operators import risk
from loanscope.plans import risk as plans
from loanscope.sources.tables import Tables, write_table
from tests.conftest import data_root


def newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 50) -> np.ndarray:
    """argmin ½‖β‖² + Σ wᵢ logloss, intercept (last entry) unpenalised."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.5 * x[:, 1] - 1.2)))).astype(int)
    rows = [(f"L{i}", int(y[i]), False, *map(float, x[i])) for i in range(n)]
    z = spark.createDataFrame(rows, "loan_id string, is_bad int, is_test boolean, "
                                    "_z0 double, _z1 double, _z2 double")
    names = ["a", "b", "c"]
    card = risk.fit(z, names, names, [0.0] * 3, [1.0] * 3)
    weights = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = newton_logistic(x, y.astype(float), weights)
    assert np.allclose(card.coefficients, beta[:-1], atol=1e-4)
    assert math.isclose(card.intercept, beta[-1], abs_tol=1e-4)


def test_more_than_a_thousand_regions(spark, sf001, tmp_path):
    loans = Tables(spark, sf001).loan_transactions.distinct().limit(400)
    numbered = number_rows(loans.crossJoin(spark.range(6)), ["loan_id", "id"], "n").withColumn(
        "region", F.format_string("r%04d", F.col("n") % 1001))
    write_table(numbered.select(*loans.columns), f"{tmp_path}/loan_transactions.parquet")
    base = str(tmp_path)
    coefs = {r.feature: r.coefficient for r in plans.fit_scorecard(spark, base).collect()}
    assert len(coefs) == 5 + 1000 + 1 and "region_r0000" not in coefs and "region_r1000" in coefs
    levels = plans.risk_features(spark, base).select(F.size("region_dummies").alias("n")).distinct()
    assert [r.n for r in levels.collect()] == [1000]

    # The same fit on whole vectors.
    train = plans.standardize_features(spark, base).where("not is_test").groupBy("loan_id").count()
    assert train.where("count % 1005 <> 0").count() == 0
    table = risk.feature_table(Tables(spark, base).loan_transactions, risk.region_levels(
        Tables(spark, base).loan_transactions))
    rows = risk.stratified_split(table).where("not is_test").select(
        "is_bad", "_region", *risk.SOURCES).toPandas()
    x = np.hstack([rows[risk.SOURCES].to_numpy(float),
                   rows["_region"].to_numpy()[:, None] == np.arange(1000)])
    scale = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(scale == 0, 1, scale)
    y = rows["is_bad"].to_numpy()
    weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    beta = newton_logistic(x, y.astype(float), weights, iters=15)
    names = risk.feature_names([f"r{i:04d}" for i in range(1, 1001)])
    assert np.allclose([coefs[n] for n in [*names, "intercept"]], beta, atol=1e-3)


def test_split_keeps_class_ratio_and_is_layout_free(spark):
    base = os.path.join(data_root(), "sf0.01")
    split = plans.stratified_split(spark, base)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.is_test]
    assert len(test) == math.ceil(0.2 * n)
    for cls in (0, 1):
        size = sum(1 for r in rows if r.is_bad == cls)
        got = sum(1 for r in test if r.is_bad == cls)
        assert abs(got - 0.2 * size) < 1
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = plans.stratified_split(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(again) == sorted(rows)


def test_auc_and_roc_against_brute_force(spark):
    rng = np.random.default_rng(3)
    probs = np.round(rng.random(300), 2)
    bad = (rng.random(300) < probs).astype(int)
    pred = spark.createDataFrame(
        [(f"L{i}", int(bad[i]), float(probs[i]), int(probs[i] >= 0.35)) for i in range(300)],
        "loan_id string, is_bad int, default_prob double, predicted_bad int")
    pos, neg = probs[bad == 1], probs[bad == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = risk.roc_auc(pred).collect()[0].auc
    assert math.isclose(auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
    pts = risk.roc_points(pred).collect()
    assert (pts[0].fpr, pts[0].tpr) == (0.0, 0.0) and (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    assert math.isclose(area, auc, rel_tol=1e-9)


def test_confusion_and_grades(spark):
    pred = spark.createDataFrame(
        [("a", 1, 0.35, 1), ("b", 0, 0.34, 0), ("c", 0, 0.9, 1), ("d", 1, 0.1, 0)],
        "loan_id string, is_bad int, default_prob double, predicted_bad int")
    c = risk.confusion(pred).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp, c.precision, c.recall) == (1, 1, 1, 1, 0.5, 0.5)
    report = {r.label: r for r in risk.class_report(risk.confusion(pred)).collect()}
    assert report["accuracy"].f1 == 0.5 and report["accuracy"].precision is None
    grades = pred.select(risk.risk_grade(F.col("default_prob")).alias("g")).collect()
    assert grades[0].g == "A – Low Risk"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_totals_match_brute_force(spark, partitions):
    rng = np.random.default_rng(partitions)
    vals = rng.integers(0, 100, size=500)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "k long, v long")
    out = cumulative_sums(df, ["k"], ["v"], partitions=partitions).orderBy("k").collect()
    assert [r.cum_v for r in out] == list(np.cumsum(vals))
    numbered = number_rows(df, [F.desc("k")], "n", partitions=partitions).collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, 500 - k) for k in range(500)]


def test_scored_portfolio_figures_agree(spark):
    base = os.path.join(data_root(), "sf0.01")
    scored = plans.score_portfolio(spark, base).cache()
    n = scored.count()
    assert sum(r.loan_count for r in risk.grade_stats(scored).collect()) == n
    assert sum(r.loan_count for r in risk.calibration(scored).collect()) == n
    assert scored.filter((F.col("default_prob") < 0) | (F.col("default_prob") > 1)).count() == 0
    scored.unpersist()


def test_prediction_and_grade_laws(spark):
    base = os.path.join(data_root(), "sf0.01")
    pred = plans.predict_default(spark, base).collect()
    assert all(r.predicted_bad == int(r.default_prob >= 0.35) for r in pred)
    split = plans.stratified_split(spark, base).collect()
    assert len(pred) == sum(1 for r in split if r.is_test)
    edges = [(0.35, "A – Low Risk"), (0.45, "B – Moderate Risk"), (0.55, "C – Elevated Risk")]
    for r in plans.score_portfolio(spark, base).collect():
        want = next((g for e, g in edges if r.default_prob <= e), "D – High Risk")
        assert r.risk_grade == want
    ranking = plans.coefficient_ranking(spark, base).collect()
    assert sorted(r.rank for r in ranking) == list(range(1, len(ranking) + 1))
    assert sum(r.is_strongest_positive for r in ranking) <= 1
    assert sum(r.is_strongest_negative for r in ranking) <= 1
    c = plans.confusion(spark, base).collect()[0]
    assert c.tn + c.fp + c.fn + c.tp == len(pred)
    auc = plans.roc_auc(spark, base).collect()[0].auc
    assert 0.5 < auc <= 1.0


def test_running_totals_keep_decimal_money_exact(spark):
    from decimal import Decimal
    amounts = [Decimal("0.10"), Decimal("0.20"), None, Decimal("1234567890123.07")] * 50
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "k long, a decimal(15,2)")
    out = cumulative_sums(df, ["k"], ["a"], partitions=4).orderBy("k").collect()
    running, want = Decimal("0"), []
    for a in amounts:
        running += a or Decimal("0")
        want.append(running)
    assert [r.cum_a for r in out] == want
