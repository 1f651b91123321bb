"""What loans cost their borrowers, whose money has no loan yet, and what may never be repaid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import money
from loanscope.operators import servicing as sv
from loanscope.operators.audit import unique_payments
from loanscope.policy import DEFAULT, Policy

AMOUNT = "decimal(25,2)"
PAID_OFF, CHARGED_OFF = "Paid off", "120+ DPD"
# Halvings of the interval that holds a rate; 60 use up the precision of a double.
HALVINGS = 60


def effective_rates(loans: DataFrame, cap: float = DEFAULT.rate_cap) -> DataFrame:
    """The yearly rate at which each loan's installments are worth its amount.

    Flat interest is charged on the whole amount until the end, so a loan costs more
    than its stated rate.  The monthly growth ``exp(u)`` lies between 1 and all that is
    due over the amount; halving that interval needs no starting guess and no row per
    installment, as the value of equal installments has a closed form.
    """
    amount, term = F.col("disbursement_amount"), F.col("term_months")
    principal = money(amount / term)
    interest = money(amount * F.col("interest_rate") / 12)
    priced = sv.serviceable_loans(loans).filter(
        (term > 0) & (amount > 0) & (F.col("interest_rate") >= 0)).select(
        "loan_id", "source_system", "interest_rate", amount, term.cast("double").alias("_n"),
        amount.cast("double").alias("_amount"), interest.cast("double").alias("_interest"),
        (principal + interest).cast("double").alias("_regular"),
        (amount - term * principal).cast("double").alias("_last_extra"))

    def halved(low_high: Column, _: Column) -> Column:
        low, high = low_high["low"], low_high["high"]
        u = (low + high) / 2
        value = (F.col("_regular") * -F.expm1(-F.col("_n") * u) / F.expm1(u)
                 + F.col("_last_extra") * F.exp(-F.col("_n") * u))
        dear = value > F.col("_amount")
        return F.struct(F.when(dear, u).otherwise(low).alias("low"),
                        F.when(dear, high).otherwise(u).alias("high"))

    whole = F.struct(F.lit(0.0).alias("low"),
                     F.log1p(F.col("_n") * F.col("_interest") / F.col("_amount")).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), whole, halved, lambda x: 12 * F.expm1(x["high"]))
    return priced.withColumn(
        "effective_rate", F.when(F.col("_interest") > 0, found).otherwise(0.0)).select(
        "loan_id", "source_system", "interest_rate", "effective_rate",
        (F.col("effective_rate") > cap).alias("above_cap"), "disbursement_amount")


def above_cap_by_source(rates: DataFrame) -> DataFrame:
    """Number and amount of the loans above the cap for each source system, zeros included."""
    above = F.col("above_cap")
    return rates.groupBy("source_system").agg(
        F.count_if(above).alias("loans_above_cap"),
        F.coalesce(F.sum(F.when(above, F.col("disbursement_amount"))), F.lit(0)).cast(AMOUNT)
        .alias("amount_above_cap"))


def match_unapplied(payments: DataFrame, loans: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Successful payments without a known loan, and the loan they fit if only one does.

    A loan fits if it was made by the payment's date and has an overdue installment that
    lacks exactly the payment's principal and interest.  Many loans and payments can share
    the same amounts, so they are never paired: loans are counted per amounts and day, and
    a running count over days gives each payment its number of fitting loans.
    """
    key = ["_principal", "_interest", "transaction_date"]
    successful = unique_payments(payments).filter(F.col("payment_status") == "successful")
    unapplied = successful.join(loans.select("loan_id").distinct(), "loan_id", "left_anti").select(
        "repayment_transaction_id", F.col("loan_id").alias("stored_loan_id"), "transaction_date",
        "repayment_total_amount", F.col("repayment_principal").cast(AMOUNT).alias("_principal"),
        F.col("repayment_interest").cast(AMOUNT).alias("_interest"))
    aged = sv.accrue(sv.allocate(sv.expand_schedule(sv.serviceable_loans(loans)),
                                 sv.payment_totals(payments, policy.payment_cutoff)), policy)
    fitting = aged.filter("installment_overdue_flag").select(
        (F.col("due_principal") - F.col("paid_principal")).cast(AMOUNT).alias("_principal"),
        (F.col("due_interest") - F.col("paid_interest")).cast(AMOUNT).alias("_interest"),
        "transaction_date", "loan_id").distinct()
    days = fitting.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("loan_id").alias("_loan"))
    asked = unapplied.select(*key, F.lit(0).cast("long").alias("_n"), F.lit(None).cast("string").alias("_loan"))
    # One row for each day of the same amounts, however many loans and payments it has.
    by_day = days.unionByName(asked).groupBy(*key).agg(F.sum("_n").alias("_n"), F.min("_loan").alias("_loan"))
    so_far = Window.partitionBy("_principal", "_interest").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = by_day.select(*key, F.sum("_n").over(so_far).alias("_n"), F.min("_loan").over(so_far).alias("_loan"))
    return unapplied.join(counted, key, "left").select(
        "repayment_transaction_id", "stored_loan_id", "transaction_date", "repayment_total_amount",
        F.coalesce("_n", F.lit(0)).alias("candidate_count"),
        F.when(F.col("_n") == 1, F.col("_loan")).alias("matched_loan_id"))


def loss_probabilities(moves: Iterable[tuple[str, str, int]], horizon: int = 12) -> dict[str, float]:
    """How likely a loan of each bucket is charged off within ``horizon`` months.

    ``moves`` counts loans that went from one bucket to another in a month.  Loans stay
    charged off or paid off; a bucket that no loan ever left has no probability of loss.
    """
    left: dict[str, dict[str, int]] = {}
    for a, b, n in moves:
        to = left.setdefault(a, {})
        to[b] = to.get(b, 0) + n
    lost = dict.fromkeys(left, 0.0) | {CHARGED_OFF: 1.0, PAID_OFF: 0.0}
    for _ in range(horizon):
        lost = {a: sum(n * lost.get(b, 0.0) for b, n in to.items()) / sum(to.values())
                for a, to in left.items()} | {CHARGED_OFF: 1.0, PAID_OFF: 0.0}
    return lost


def allowance(states: DataFrame, loans: DataFrame, transfers: DataFrame, lost: DataFrame,
              month_end: dt.date) -> DataFrame:
    """Expected loss on each loan still on the book at ``month_end``.

    ``states`` are month-end delinquency states, ``lost`` the loss probability of each
    bucket.  Loans paid off, charged off or sold by then carry no allowance.
    """
    sold = transfers.filter(F.col("transfer_date") <= F.lit(month_end)).select("loan_id")
    book = sv.serviceable_loans(loans).select("loan_id", "disbursement_amount")
    unpaid = F.greatest(F.col("disbursement_amount") - F.col("principal_paid"), F.lit(0)).cast(AMOUNT)
    return (
        states.filter((F.col("month_end") == F.lit(month_end)) & ~F.col("bucket").isin(PAID_OFF, CHARGED_OFF))
        .join(sold, "loan_id", "left_anti").join(book, "loan_id").join(lost, "bucket", "left")
        .select("month_end", "loan_id", "bucket", unpaid.alias("unpaid_principal"),
                F.coalesce("loss_probability", F.lit(0.0)).alias("loss_probability"))
        .withColumn("allowance", F.col("unpaid_principal").cast("double") * F.col("loss_probability")))


MATCH_UNAPPLIED_PAYMENTS_SQL = sv.SERVICING_SQL_CTES + """
, firsts AS (
  SELECT * FROM repayment_transactions
  QUALIFY row_number() OVER (PARTITION BY repayment_transaction_id ORDER BY ingested_at) = 1
),
lacking AS (
  SELECT DISTINCT a.loan_id, l.transaction_date, a.due_p - a.paid_p AS p, a.i - a.paid_i AS i
  FROM aged a JOIN (SELECT DISTINCT loan_id, transaction_date FROM loan_transactions) l USING (loan_id)
  WHERE a.overdue
)
SELECT f.repayment_transaction_id, f.loan_id AS stored_loan_id, f.transaction_date, f.repayment_total_amount,
       count(DISTINCT c.loan_id) AS candidate_count,
       CASE WHEN count(DISTINCT c.loan_id) = 1 THEN min(c.loan_id) END AS matched_loan_id
FROM firsts f LEFT JOIN lacking c ON c.p = f.repayment_principal * 100 AND c.i = f.repayment_interest * 100
  AND c.transaction_date <= f.transaction_date
WHERE f.payment_status = 'successful'
  AND NOT EXISTS (SELECT 1 FROM loan_transactions l WHERE l.loan_id = f.loan_id)
GROUP BY ALL
"""
