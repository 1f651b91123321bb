"""Completeness of the journal: is every event booked, and is every booking an event?

The loan book, the schedule, the payment feed and the loan sales say what should
have been booked for each loan; the journal says what was.  Both sides are added
up per loan and transaction type in one aggregation, so neither a missing side
nor a loan id shared by many rows needs a join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(25, 2)
# The last date up to which payments are compared.
AS_OF = dt.date(2026, 4, 30)
# The account whose debit carries an event's amount, by transaction type.
DEBITED = {
    "disbursement": "1301", "interest_accrual": "1320", "overdue_interest_accrual": "1321",
    "repayment": "1002", "charge_off": "7111", "loan_transfer": "1002",
}


def _events(rows: DataFrame, kind: str, amount: str) -> DataFrame:
    return rows.select("loan_id", F.lit(kind).alias("transaction_type"), F.col(amount).alias("_source"),
                       F.lit(None).cast(T.DecimalType(15, 2)).alias("_booked"))


def source_events(loans: DataFrame, schedule: DataFrame, payments: DataFrame, transfers: DataFrame,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """What the stored tables say should be booked.

    Rows stored twice count once, a payment only as first delivered with the status
    ``successful``, and a loan stored with several amounts for each of them.
    """
    paid = payments.where(F.col("payment_status") == "successful").groupBy("repayment_transaction_id").agg(
        F.min_by(F.struct("loan_id", "transaction_date", "repayment_total_amount"), "ingested_at").alias("_p")) \
        .select("_p.*").where(F.col("transaction_date") <= F.lit(as_of))
    installments = schedule.distinct()
    written_off = loans.where(F.col("loan_status") == "written_off")
    return reduce(DataFrame.unionByName, [
        _events(loans.select("loan_id", "disbursement_id", "disbursement_amount").distinct(),
                "disbursement", "disbursement_amount"),
        _events(installments, "interest_accrual", "due_interest"),
        _events(installments, "overdue_interest_accrual", "overdue_interest_due"),
        _events(paid, "repayment", "repayment_total_amount"),
        _events(written_off.select("loan_id", "disbursement_id", "charge_off_amount").distinct(),
                "charge_off", "charge_off_amount"),
        _events(transfers.distinct(), "loan_transfer", "transfer_price"),
    ])


def bookings(entries: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The journal's debit legs that carry the amount of an event."""
    carries = reduce(Column.__or__, [
        (F.col("transaction_type") == kind) & (F.col("account_code") == account)
        for kind, account in DEBITED.items()])
    in_time = (F.col("transaction_type") != "repayment") | (F.col("transaction_date") <= F.lit(as_of))
    return entries.where(carries & in_time).dropDuplicates(["entry_id"]).select(
        "loan_id", "transaction_type", F.lit(None).cast(T.DecimalType(15, 2)).alias("_source"),
        F.col("debit_amount").alias("_booked"))


def compared(events: DataFrame, booked: DataFrame) -> DataFrame:
    """Source and booked amount of every loan and transaction type that either side has."""
    zero = F.lit(0).cast(AMOUNT)
    return events.unionByName(booked).groupBy("loan_id", "transaction_type").agg(
        F.coalesce(F.sum("_source"), zero).alias("source_amount"),
        F.coalesce(F.sum("_booked"), zero).alias("booked_amount"))


def differing(amounts: DataFrame) -> DataFrame:
    """The loans and types whose amounts differ, with what is wrong."""
    issue = F.when(F.col("booked_amount") == 0, "not_booked").when(
        F.col("source_amount") == 0, "no_source").otherwise("amount_differs")
    return amounts.where("source_amount <> booked_amount").withColumn(
        "difference", F.col("booked_amount") - F.col("source_amount")).withColumn("issue", issue)


def counts_by_type(amounts: DataFrame) -> DataFrame:
    """How many loans were compared, and how many differ, per transaction type."""
    return amounts.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("compared_loans"),
        F.count_if(F.col("source_amount") != F.col("booked_amount")).alias("differing_loans"))


RECONCILE_EVENTS_TO_JOURNAL_SQL = """
WITH s AS (SELECT DISTINCT * FROM repayment_schedule),
p AS (
  SELECT DISTINCT ON (repayment_transaction_id) * FROM repayment_transactions
  WHERE payment_status = 'successful' ORDER BY repayment_transaction_id, ingested_at
),
source AS (
  SELECT loan_id, 'disbursement' AS t, disbursement_amount AS a
  FROM (SELECT DISTINCT loan_id, disbursement_id, disbursement_amount FROM loan_transactions)
  UNION ALL SELECT loan_id, 'interest_accrual', due_interest FROM s
  UNION ALL SELECT loan_id, 'overdue_interest_accrual', overdue_interest_due FROM s
  UNION ALL SELECT loan_id, 'repayment', repayment_total_amount FROM p
    WHERE transaction_date <= DATE '2026-04-30'
  UNION ALL SELECT loan_id, 'charge_off', charge_off_amount
  FROM (SELECT DISTINCT loan_id, disbursement_id, charge_off_amount FROM loan_transactions
        WHERE loan_status = 'written_off')
  UNION ALL SELECT loan_id, 'loan_transfer', transfer_price FROM (SELECT DISTINCT * FROM loan_transfers)
),
booked AS (
  SELECT loan_id, transaction_type AS t, debit_amount AS a
  FROM (SELECT DISTINCT ON (entry_id) * FROM accounting_entries)
  WHERE (transaction_type, account_code) IN (
      ('disbursement', '1301'), ('interest_accrual', '1320'), ('overdue_interest_accrual', '1321'),
      ('repayment', '1002'), ('charge_off', '7111'), ('loan_transfer', '1002'))
    AND (transaction_type <> 'repayment' OR transaction_date <= DATE '2026-04-30')
),
a AS (SELECT loan_id, t, coalesce(sum(a), 0) AS a FROM source GROUP BY ALL),
b AS (SELECT loan_id, t, coalesce(sum(a), 0) AS a FROM booked GROUP BY ALL)
SELECT coalesce(a.loan_id, b.loan_id), coalesce(a.t, b.t), coalesce(a.a, 0), coalesce(b.a, 0),
       coalesce(b.a, 0) - coalesce(a.a, 0),
       CASE WHEN coalesce(b.a, 0) = 0 THEN 'not_booked' WHEN coalesce(a.a, 0) = 0 THEN 'no_source'
            ELSE 'amount_differs' END
FROM a FULL JOIN b ON a.loan_id IS NOT DISTINCT FROM b.loan_id AND a.t = b.t
WHERE coalesce(a.a, 0) <> coalesce(b.a, 0)
"""
