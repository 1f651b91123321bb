"""Account balances from the journal: the trial balance and loan statements.

A journal leg delivered twice counts once.  Balances are debit minus credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from loanscope.functions.ordering import cumulative_sums

BALANCE = T.DecimalType(25, 2)
# What a borrower can owe: principal, interest and overdue interest.
RECEIVABLES = ["1301", "1320", "1321"]


def distinct_legs(entries: DataFrame) -> DataFrame:
    return entries.dropDuplicates(["entry_id"])


def monthly_movements(entries: DataFrame) -> DataFrame:
    """Debits and credits of each account in each accounting month (its first day)."""
    return distinct_legs(entries).groupBy(
        F.trunc("accounting_date", "month").alias("_month"), "account_code").agg(
        F.sum("debit_amount").alias("total_debit"), F.sum("credit_amount").alias("total_credit"))


def trial_balance(moved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, movements and closing balance of every account in every month.

    ``moved`` comes from :func:`monthly_movements`.  Months run from the first to the
    last accounting date, months without legs included.  Accounts are those of the chart and any other code in the journal;
    the latter have no name, type or ``wrong_side``, which is true when a balance
    lies on the side opposite to the account's normal one.
    """
    first, last = moved.agg(F.min("_month")).scalar(), moved.agg(F.max("_month")).scalar()
    codes = accounts.select("account_code").union(moved.select("account_code")).distinct()
    grid = codes.select("account_code", F.explode(
        F.sequence(first, last, F.expr("interval 1 month"))).alias("_month"))
    zero = F.lit(0).cast(BALANCE)
    rows = grid.join(moved, ["_month", "account_code"], "left").join(accounts, "account_code", "left")
    # One row per month and account, so a window per account is short.
    so_far = Window.partitionBy("account_code").orderBy("_month")
    rows = rows.withColumns({c: F.coalesce(c, zero) for c in ("total_debit", "total_credit")}) \
        .withColumn("closing_balance", F.sum(F.col("total_debit") - F.col("total_credit")).over(so_far))
    closing = F.col("closing_balance")
    return rows.select(
        F.date_format("_month", "yyyy-MM").alias("month"), "account_code", "account_name", "account_type",
        (closing - F.col("total_debit") + F.col("total_credit")).cast(BALANCE).alias("opening_balance"),
        F.col("total_debit").cast(BALANCE), F.col("total_credit").cast(BALANCE),
        closing.cast(BALANCE).alias("closing_balance"),
        F.when(F.col("normal_balance") == "debit", closing < 0)
        .when(F.col("normal_balance") == "credit", closing > 0)
        .when(F.col("normal_balance").isNotNull(), F.lit(False)).alias("wrong_side"))


def month_checks(balances: DataFrame) -> DataFrame:
    """Whether each month's debits equal its credits, from the trial balance."""
    return balances.groupBy("month").agg(
        F.sum("total_debit").alias("total_debit"), F.sum("total_credit").alias("total_credit"),
    ).withColumn("balanced", F.col("total_debit") == F.col("total_credit"))


def legs_outside_chart(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Journal legs on accounts that the chart does not list."""
    return distinct_legs(entries.join(accounts, "account_code", "left_anti")).select(*entries.columns)


def loan_statements(entries: DataFrame) -> DataFrame:
    """Every movement of each loan's receivables with the balance after it.

    Movements are ordered by date, increases before decreases, then entry id.
    ``exceeds_balance`` marks repayments beyond the outstanding principal.  A loan
    may have any number of movements: running totals are not taken loan by loan
    in one task.
    """
    change = (F.col("debit_amount") - F.col("credit_amount")).cast("decimal(16,2)")
    legs = distinct_legs(entries.where(F.col("account_code").isin(RECEIVABLES))).select(
        "loan_id", "account_code", "entry_id", "transaction_id", "transaction_type", "transaction_date",
        change.alias("change"), (change < 0).alias("_decrease"))
    balance = F.col("cum_change")
    return cumulative_sums(
        legs, ["transaction_date", "_decrease", "entry_id"], ["change"],
        within=["loan_id", "account_code"]).select(
        "loan_id", "account_code", "entry_id", "transaction_id", "transaction_type", "transaction_date",
        "change", balance.cast(BALANCE).alias("balance_after"),
        F.coalesce((F.col("transaction_type") == "repayment") & (F.col("account_code") == "1301")
                   & F.col("_decrease") & (balance < 0), F.lit(False)).alias("exceeds_balance"))


TRIAL_BALANCE_SQL = """
WITH legs AS (SELECT DISTINCT ON (entry_id) * FROM accounting_entries),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(accounting_date)),
                                date_trunc('month', max(accounting_date)), INTERVAL 1 MONTH))::DATE AS m
  FROM legs
),
codes AS (SELECT account_code FROM chart_of_accounts UNION SELECT account_code FROM legs),
grid AS (
  SELECT m, account_code,
         (SELECT coalesce(sum(debit_amount), 0) FROM legs l WHERE l.account_code = c.account_code
            AND date_trunc('month', l.accounting_date) = m) AS debit,
         (SELECT coalesce(sum(credit_amount), 0) FROM legs l WHERE l.account_code = c.account_code
            AND date_trunc('month', l.accounting_date) = m) AS credit,
         (SELECT coalesce(sum(debit_amount - credit_amount), 0) FROM legs l
          WHERE l.account_code = c.account_code AND l.accounting_date < m + INTERVAL 1 MONTH) AS closing,
         (SELECT coalesce(sum(debit_amount - credit_amount), 0) FROM legs l
          WHERE l.account_code = c.account_code AND l.accounting_date < m) AS opening
  FROM months, codes c
)
SELECT strftime(m, '%Y-%m') AS month, account_code, account_name, account_type, opening, debit, credit,
       closing, CASE WHEN normal_balance IS NOT NULL THEN (closing < 0 AND normal_balance = 'debit')
                       OR (closing > 0 AND normal_balance = 'credit') END AS wrong_side
FROM grid LEFT JOIN chart_of_accounts USING (account_code)
"""

LOAN_STATEMENTS_SQL = """
WITH legs AS (
  SELECT DISTINCT ON (entry_id) *, debit_amount - credit_amount AS change
  FROM accounting_entries WHERE account_code IN ('1301', '1320', '1321')
),
running AS (
  SELECT *, sum(change) OVER (PARTITION BY loan_id, account_code
    ORDER BY transaction_date, change < 0, entry_id ROWS UNBOUNDED PRECEDING) AS balance
  FROM legs
)
SELECT loan_id, account_code, entry_id, transaction_id, transaction_type, transaction_date, change, balance,
       transaction_type = 'repayment' AND account_code = '1301' AND change < 0 AND balance < 0
FROM running
"""
