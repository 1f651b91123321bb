"""Backtest of the scorecard: each month's loans scored by a model that knows earlier ones only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.ordering import cumulative_sums
from loanscope.operators import risk


def month_of(date: str = "transaction_date") -> F.Column:
    return F.date_format(date, "yyyy-MM")


def fit_before(loans: DataFrame, month: str) -> tuple[risk.Scorecard | None, DataFrame]:
    """The scorecard fitted on all trainable loans before ``month``, and that month's loans.

    Regions, means and deviations come from the earlier loans alone.  The scorecard is None
    if these are all good or all bad.  The loans have ``default_prob``, null without a scorecard.
    """
    known = loans.where(month_of() <= month)
    levels = risk.region_levels(known.where(month_of() < month))
    split = risk.feature_table(known, levels).where("trainable").withColumn("is_test", month_of() == month)
    classes = split.where("not is_test").agg(F.min("is_bad"), F.max("is_bad")).first()
    if classes[0] == classes[1]:
        return None, split.where("is_test").select("is_bad", F.lit(None).cast("double").alias("default_prob"))
    means, scales = risk.scaling(split, levels)
    z = risk.standardized(split, means, scales)
    card = risk.fit(z, risk.feature_names(levels), risk.SOURCES, means, scales)
    return card, card.with_probability(z.where("is_test")).select("is_bad", "default_prob")


def month_results(scored: DataFrame) -> DataFrame:
    """Rows, bad rate, mean prediction and AUC of each ``month`` of scored loans.

    The AUC is null if a month's loans are all good or all bad, or have no score.
    """
    bad = F.col("is_bad") == 1
    totals = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.col("is_bad").cast("double")).alias("bad_rate"),
        F.avg("default_prob").alias("mean_default_prob"), F.count_if(bad).alias("_bad"))
    counts = scored.where("default_prob is not null").groupBy("month", "default_prob").agg(
        F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"))
    below = cumulative_sums(counts, ["default_prob"], ["good"], inclusive=False, within=["month"])
    wins = below.groupBy("month").agg(F.sum(F.col("bad") * (F.col("cum_good") + F.col("good") * 0.5)).alias("_wins"))
    pairs = (F.col("_bad") * (F.col("test_rows") - F.col("_bad"))).cast("double")
    return totals.join(wins, "month", "left").select(
        "month", "test_rows", "bad_rate", "mean_default_prob",
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))
