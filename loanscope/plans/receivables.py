"""Jobs over money that is owed: true cost of loans, unapplied payments, loss allowance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import receivables as rv
from loanscope.operators import servicing as sv
from loanscope.policy import DEFAULT, Policy
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, write_and_read, write_table


def run_rate_compliance(spark: SparkSession, base: str, out: str, cap: float = DEFAULT.rate_cap) -> DataFrame:
    """Writes under ``out`` the ``rates`` of all loans and, ``by_source``, the number and amount
    of those above the cap.  Returns the rates."""
    rates = write_and_read(rv.effective_rates(Tables(spark, base).loan_transactions, cap), f"{out}/rates")
    write_table(rv.above_cap_by_source(rates), f"{out}/by_source")
    return rates.drop("disbursement_amount")


def effective_rate_compliance(spark: SparkSession, base: str) -> DataFrame:
    """What each loan costs per year under flat interest, and whether that is above the cap."""
    return run_rate_compliance(spark, base, new_work_dir(spark, "effective_rate_compliance"))


def run_cash_application(spark: SparkSession, base: str, out: str, policy: Policy = DEFAULT) -> DataFrame:
    """Writes under ``out`` all unapplied ``payments`` and, for ``review``, those that do not fit
    exactly one loan.  Returns the payments."""
    t = Tables(spark, base)
    found = write_and_read(rv.match_unapplied(t.repayment_transactions, t.loan_transactions, policy),
                           f"{out}/payments")
    write_table(found.filter(F.col("matched_loan_id").isNull()), f"{out}/review")
    return found


def match_unapplied_payments(spark: SparkSession, base: str) -> DataFrame:
    """The loan that each payment without a valid loan id was meant for, where only one fits."""
    return run_cash_application(spark, base, new_work_dir(spark, "match_unapplied_payments"))


def run_loss_allowance(spark: SparkSession, base: str, out: str, horizon: int = 12,
                       policy: Policy = DEFAULT) -> DataFrame:
    """Writes under ``out`` the month-end ``states`` of all loans, the ``probabilities`` of loss per
    bucket, the ``allowance`` of each loan and its ``total``.  Returns the allowance."""
    t = Tables(spark, base)
    states = write_and_read(sv.month_end_delinquency(t.loan_transactions, t.repayment_transactions, policy),
                            f"{out}/states")
    # A row for each pair of the seven buckets at most.
    moves = sv.delinquency_roll_rates(states).groupBy("from_bucket", "to_bucket").agg(F.sum("loan_count")).collect()
    lost = write_and_read(spark.createDataFrame(
        list(rv.loss_probabilities(moves, horizon).items()), "bucket string, loss_probability double"),
        f"{out}/probabilities")
    month_end = policy.as_of.replace(day=1) - dt.timedelta(days=1)
    found = write_and_read(rv.allowance(states, t.loan_transactions, t.loan_transfers, lost, month_end),
                           f"{out}/allowance")
    write_table(found.agg(F.lit(month_end).alias("month_end"),
                          F.coalesce(F.sum("allowance"), F.lit(0.0)).alias("allowance")), f"{out}/total")
    return found


def credit_loss_allowance(spark: SparkSession, base: str) -> DataFrame:
    """The reserve against expected losses on each loan at the last month end."""
    return run_loss_allowance(spark, base, new_work_dir(spark, "credit_loss_allowance"))
