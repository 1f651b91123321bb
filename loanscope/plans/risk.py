"""Credit-risk scoring jobs over a folder of stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import backtest, drift, gate, history, monitoring, risk
from loanscope.plans.gate import labelled
from loanscope.policy import DEFAULT, Policy
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, write_and_read, write_table


@dataclass
class _Training:
    """Everything one scoring run derives from the loan book."""
    levels: list[str]
    table: DataFrame
    split: DataFrame
    z: DataFrame
    card: risk.Scorecard


def _train(spark: SparkSession, base: str, policy: Policy = DEFAULT) -> _Training:
    loans = Tables(spark, base).loan_transactions
    levels = risk.region_levels(loans)
    names = risk.feature_names(levels)
    table = risk.feature_table(loans, levels, policy.seed)
    split = risk.stratified_split(table, policy).persist(StorageLevel.MEMORY_AND_DISK)
    means, scales = risk.scaling(split, levels)
    z = risk.standardized(split, means, scales)
    card = risk.fit(z, names, risk.SOURCES, means, scales)
    return _Training(levels, table, split, z, card)


def risk_features(spark: SparkSession, base: str) -> DataFrame:
    loans = Tables(spark, base).loan_transactions
    levels = risk.region_levels(loans)
    return risk.risk_features(risk.feature_table(loans, levels), levels)


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    loans = Tables(spark, base).loan_transactions
    levels = risk.region_levels(loans)
    split = risk.stratified_split(risk.feature_table(loans, levels))
    return split.select("loan_id", "is_bad", "is_test")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    loans = Tables(spark, base).loan_transactions
    levels = risk.region_levels(loans)
    split = risk.stratified_split(risk.feature_table(loans, levels))
    means, scales = risk.scaling(split, levels)
    return risk.standardize_long(
        risk.standardized(split, means, scales), risk.feature_names(levels), means, scales)


def run_fit(spark: SparkSession, base: str, out: str, policy: Policy = DEFAULT) -> DataFrame:
    """Fit the scorecard; writes its ``split`` and ``coefficients`` under ``out``."""
    tr = _train(spark, base, policy)
    try:
        write_table(tr.split.select("loan_id", "is_bad", "is_test"), f"{out}/split")
        return write_and_read(risk.coefficients_frame(spark, tr.card), f"{out}/coefficients")
    finally:
        tr.split.unpersist()


def fit_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return run_fit(spark, base, new_work_dir(spark, "fit_scorecard"))


def predict_default(spark: SparkSession, base: str) -> DataFrame:
    tr = _train(spark, base)
    return risk.predict(tr.z, tr.card)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return risk.roc_auc(predict_default(spark, base))


def roc_points(spark: SparkSession, base: str) -> DataFrame:
    return risk.roc_points(predict_default(spark, base))


def confusion(spark: SparkSession, base: str) -> DataFrame:
    return risk.confusion(predict_default(spark, base))


def class_report(spark: SparkSession, base: str) -> DataFrame:
    return risk.class_report(risk.confusion(predict_default(spark, base)))


def coefficient_ranking(spark: SparkSession, base: str) -> DataFrame:
    return risk.coefficient_ranking(fit_scorecard(spark, base))


def score_portfolio(spark: SparkSession, base: str) -> DataFrame:
    tr = _train(spark, base)
    return risk.score_portfolio(tr.table, tr.card)


def grade_stats(spark: SparkSession, base: str) -> DataFrame:
    return risk.grade_stats(score_portfolio(spark, base))


def calibration(spark: SparkSession, base: str) -> DataFrame:
    return risk.calibration(score_portfolio(spark, base))


def run_backtest(spark: SparkSession, base: str, out: str, at_once: int = 4) -> DataFrame:
    """Test the scorecard on each origination month but the first.

    Writes under ``out`` the ``coefficients`` of each month's scorecard, the ``scored`` loans
    and the ``results``, which it returns.  Loans of later months never change a row.  One
    model is fitted for each month, ``at_once`` of them at the same time, as the jobs of a
    single fit are too small to fill a cluster.
    """
    loans = write_and_read(Tables(spark, base).loan_transactions.distinct(), f"{out}/loans")
    sizes = risk.feature_table(loans, []).where("trainable").groupBy(
        backtest.month_of().alias("month")).agg(F.count(F.lit(1)).alias("n")).orderBy("month").collect()
    months = [row["month"] for row in sizes[1:]]
    with ThreadPoolExecutor(at_once) as pool:
        fitted = list(pool.map(lambda month: backtest.fit_before(loans, month), months))
    cards = [(month, feature, weight) for month, (card, _) in zip(months, fitted) if card
             for feature, weight in [*zip(card.features, card.coefficients), ("intercept", card.intercept)]]
    write_table(spark.createDataFrame(cards, "month string, feature string, coefficient double"),
                f"{out}/coefficients")
    scored = spark.createDataFrame([], "is_bad int, default_prob double, month string")
    for month, (_, found) in zip(months, fitted):
        scored = scored.unionByName(found.withColumn("month", F.lit(month)))
    scored = write_and_read(scored, f"{out}/scored")
    earlier = list(accumulate(row["n"] for row in sizes))
    train = spark.createDataFrame(list(zip(months, earlier)), "month string, train_rows long")
    return write_and_read(train.join(backtest.month_results(scored), "month").select(
        "month", "train_rows", "test_rows", "bad_rate", "mean_default_prob", "auc"), f"{out}/results")


def backtest_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """How well a scorecard fitted on earlier months ranks each month's loans."""
    return run_backtest(spark, base, new_work_dir(spark, "backtest_scorecard"))


def scorecard_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far accepted incoming loans of each arrival month are from the loan book."""
    t = Tables(spark, base)
    accepted = write_and_read(
        history.cast_to_book(gate.accepted(labelled(spark, base)), ["batch_id"]).join(
            monitoring.batch_months(t.incoming_loans), "batch_id"),
        f"{new_work_dir(spark, 'scorecard_drift')}/accepted")
    return drift.input_drift(accepted, t.loan_transactions.distinct())


def run_scorecard(spark: SparkSession, base: str, out: str,
                  policy: Policy = DEFAULT) -> DataFrame:
    """The whole scoring job.

    Writes under ``out``: ``split``, ``coefficients``, ``predictions``,
    ``auc``, ``confusion``, ``class_report``, ``scored`` (the graded
    portfolio), ``grade_stats`` and ``calibration``.  Returns the scored
    portfolio as written.
    """
    tr = _train(spark, base, policy)
    try:
        write_table(tr.split.select("loan_id", "is_bad", "is_test"), f"{out}/split")
        write_table(risk.coefficients_frame(spark, tr.card), f"{out}/coefficients")
        pred = write_and_read(risk.predict(tr.z, tr.card, policy), f"{out}/predictions")
        write_table(risk.roc_auc(pred), f"{out}/auc")
        write_table(risk.roc_points(pred), f"{out}/roc")
        conf = write_and_read(risk.confusion(pred), f"{out}/confusion")
        write_table(risk.class_report(conf), f"{out}/class_report")
        scored = write_and_read(risk.score_portfolio(tr.table, tr.card, policy), f"{out}/scored")
        write_table(risk.grade_stats(scored), f"{out}/grade_stats")
        write_table(risk.calibration(scored), f"{out}/calibration")
    finally:
        tr.split.unpersist()
    return scored


def credit_risk_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return run_scorecard(spark, base, new_work_dir(spark, "credit_risk_scorecard"))
