"""Reconciliation of the stored tables: do loans, schedules, payments and the
ledger agree to the cent?

These checks are exact (a one-cent gap fails) and null-safe (a missing value
fails rather than silently passing).  The tolerant, SQL-style variants live in
:mod:`loanscope.operators.audit`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_principal(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stored loan rows whose scheduled principal differs from the amount,
    including loans with no schedule at all."""
    sched = schedule.groupBy("loan_id").agg(
        F.sum("due_principal").alias("scheduled_principal_total"))
    diff = F.col("scheduled_principal_total") - F.col("disbursement_amount")
    return (
        loans.select("loan_id", "disbursement_amount").join(sched, "loan_id", "left")
        .withColumn("principal_difference", diff)
        .filter(~F.col("principal_difference").eqNullSafe(0))
        .select("loan_id", "disbursement_amount", "scheduled_principal_total",
                "principal_difference")
    )


RECONCILE_PRINCIPAL_SQL = """
SELECT l.loan_id, l.disbursement_amount, s.t AS scheduled_principal_total,
       s.t - l.disbursement_amount AS principal_difference
FROM loan_transactions l
LEFT JOIN (SELECT loan_id, sum(due_principal) AS t FROM repayment_schedule GROUP BY loan_id) s
  ON l.loan_id = s.loan_id
WHERE (s.t - l.disbursement_amount) IS DISTINCT FROM 0
"""


def ledger_balances(entries: DataFrame) -> DataFrame:
    """Debit, credit and signed totals per transaction_id."""
    return entries.groupBy("transaction_id").agg(
        F.sum("debit_amount").alias("total_debit"),
        F.sum("credit_amount").alias("total_credit"),
        F.sum("signed_amount").alias("net_signed_amount"),
    ).withColumn("debit_credit_difference", F.col("total_debit") - F.col("total_credit"))


def reconcile_ledger(entries: DataFrame) -> DataFrame:
    """Transactions whose legs do not balance exactly.

    Grouping by transaction_id alone means a migration transaction shared by
    many loans is one very large group; the sums are partially aggregated on
    the map side, so that group never has to fit in one task.
    """
    return ledger_balances(entries).filter(
        ~F.col("net_signed_amount").eqNullSafe(0) | ~F.col("debit_credit_difference").eqNullSafe(0)
    )


RECONCILE_LEDGER_SQL = """
SELECT transaction_id, sum(debit_amount) AS total_debit, sum(credit_amount) AS total_credit,
       sum(signed_amount) AS net_signed_amount,
       sum(debit_amount) - sum(credit_amount) AS debit_credit_difference
FROM accounting_entries GROUP BY transaction_id
HAVING sum(signed_amount) IS DISTINCT FROM 0
    OR (sum(debit_amount) - sum(credit_amount)) IS DISTINCT FROM 0
"""


def reconcile_payments(payments: DataFrame) -> DataFrame:
    """Payment rows whose total is not principal plus interest (or is null)."""
    calc = F.col("repayment_principal") + F.col("repayment_interest")
    return (
        payments.select("repayment_transaction_id", "loan_id", "repayment_total_amount",
                        calc.alias("calculated_total"))
        .withColumn("repayment_difference",
                    F.col("repayment_total_amount") - F.col("calculated_total"))
        .filter(~F.col("repayment_difference").eqNullSafe(0))
    )


RECONCILE_PAYMENTS_SQL = """
SELECT repayment_transaction_id, loan_id, repayment_total_amount,
       repayment_principal + repayment_interest AS calculated_total,
       repayment_total_amount - (repayment_principal + repayment_interest) AS repayment_difference
FROM repayment_transactions
WHERE (repayment_total_amount - (repayment_principal + repayment_interest))
      IS DISTINCT FROM 0
"""


def reconcile_overpayment(schedule: DataFrame) -> DataFrame:
    """Installments with more principal or interest paid than due."""
    return schedule.filter(
        (F.col("paid_principal") > F.col("due_principal"))
        | (F.col("paid_interest") > F.col("due_interest"))
    ).select("loan_id", "installment_no", "due_principal", "paid_principal", "due_interest",
             "paid_interest")


RECONCILE_OVERPAYMENT_SQL = """
SELECT loan_id, installment_no, due_principal, paid_principal, due_interest, paid_interest
FROM repayment_schedule
WHERE paid_principal > due_principal OR paid_interest > due_interest
"""

# The four balance checks, their sample ordering key.
CHECKS = {
    "principal_balance": ["loan_id"],
    "accounting_balance": ["transaction_id"],
    "repayment_amount": ["repayment_transaction_id"],
    "schedule_overpayment": ["loan_id", "installment_no"],
}


def check_results(loans: DataFrame, schedule: DataFrame, payments: DataFrame,
                  entries: DataFrame) -> dict[str, DataFrame]:
    return {
        "principal_balance": reconcile_principal(loans, schedule),
        "accounting_balance": reconcile_ledger(entries),
        "repayment_amount": reconcile_payments(payments),
        "schedule_overpayment": reconcile_overpayment(schedule),
    }


def reconcile_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its issue count and verdict, plus an 'overall' row."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("issue_count")).select(
            F.lit(name).alias("check_name"), "issue_count")
        for name, df in results.items()
    ]
    per_check = reduce(DataFrame.unionByName, counts)
    overall = per_check.agg(
        F.lit("overall").alias("check_name"),
        F.sum("issue_count").cast("long").alias("issue_count"),
    )
    out = per_check.unionByName(overall)
    return out.withColumn("passed", F.col("issue_count") == 0)


def sample_failures(df: DataFrame, key: list[str], n: int = 10) -> DataFrame:
    """Up to ``n`` failing rows, lowest key first (a top-k, not a full sort)."""
    return df.orderBy(*key).limit(n)


RECONCILE_SUMMARY_SQL = f"""
WITH c AS (
  SELECT 'principal_balance' AS check_name, (SELECT count(*) FROM ({RECONCILE_PRINCIPAL_SQL}))
    AS issue_count
  UNION ALL SELECT 'accounting_balance', (SELECT count(*) FROM ({RECONCILE_LEDGER_SQL}))
  UNION ALL SELECT 'repayment_amount', (SELECT count(*) FROM ({RECONCILE_PAYMENTS_SQL}))
  UNION ALL SELECT 'schedule_overpayment', (SELECT count(*) FROM ({RECONCILE_OVERPAYMENT_SQL}))
)
SELECT check_name, issue_count, issue_count = 0 AS passed FROM c
UNION ALL
SELECT 'overall', sum(issue_count), sum(issue_count) = 0 FROM c
"""
