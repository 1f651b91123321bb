"""Business KPIs: targets, month-end monitoring rates and lifecycle counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import utc_date
from loanscope.operators import monitoring, reconcile
from loanscope.operators.gate import GATE_SQL_CTES
from loanscope.policy import DEFAULT, Policy


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pass_rates(loans: DataFrame, schedule: DataFrame, entries: DataFrame) -> DataFrame:
    """One row: transactions and unbalanced transactions, loans and loans whose
    schedule does not match the disbursed amount.  The four figures are scalar
    subqueries, each a single aggregation."""
    balances = reconcile.ledger_balances(entries)
    unbalanced = (~F.col("net_signed_amount").eqNullSafe(0)
                  | ~F.col("debit_credit_difference").eqNullSafe(0))
    failing = reconcile.reconcile_principal(loans, schedule).select("loan_id").distinct()
    return loans.sparkSession.range(1).select(
        balances.agg(F.count(F.lit(1))).scalar().alias("txns"),
        balances.agg(F.count_if(unbalanced)).scalar().alias("bad_txns"),
        loans.agg(F.count_distinct("loan_id")).scalar().alias("loans"),
        failing.agg(F.count(F.lit(1))).scalar().alias("bad_loans"),
    )


def kpi_targets(labelled: DataFrame, loans: DataFrame, schedule: DataFrame,
                entries: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Each batch's quality score, rejection rate and soft-warning rate, and the
    ledger and schedule pass rates, against the business targets."""
    counts = labelled.groupBy("batch_id").agg(*monitoring.metric_aggregates())
    total = F.col("total_records")
    rej = _ratio(F.col("rejected_records"), total)
    soft = _ratio(F.col("_soft_rows"), total)
    score = 100.0 - policy.rejection_weight * rej - policy.soft_weight * soft
    tg = policy.targets

    def kpi(name: str, value: Column, met: Column) -> Column:
        return F.struct(F.lit(name).alias("kpi"), value.cast("double").alias("value"),
                        F.lit(float(tg[name])).alias("target"), met.alias("met"))

    per_batch = counts.select("batch_id", F.inline(F.array(
        kpi("quality_score", score, score >= tg["quality_score"]),
        kpi("rejection_rate", rej, rej < tg["rejection_rate"]),
        kpi("soft_warning_rate", soft, soft < tg["soft_warning_rate"]),
    )))
    rates = pass_rates(loans, schedule, entries)
    ledger_rate = F.coalesce(1.0 - _ratio(F.col("bad_txns"), F.col("txns")), F.lit(1.0))
    ledger_rate = F.when(F.col("txns") > 0, ledger_rate).otherwise(1.0)
    sched_rate = F.when(F.col("loans") > 0, 1.0 - _ratio(F.col("bad_loans"), F.col("loans"))) \
        .otherwise(1.0)
    overall = rates.select(F.lit(None).cast("long").alias("batch_id"), F.inline(F.array(
        kpi("ledger_pass_rate", ledger_rate, ledger_rate >= tg["ledger_pass_rate"]),
        kpi("schedule_pass_rate", sched_rate, sched_rate >= tg["schedule_pass_rate"]),
    )))
    return per_batch.unionByName(overall)


def monthly_monitoring(labelled: DataFrame, loans: DataFrame, schedule: DataFrame,
                       entries: DataFrame, month_end: dt.date | None = None,
                       policy: Policy = DEFAULT) -> DataFrame:
    """Month-end rates: missing fields, duplicates, rejections, ledger and
    schedule mismatches, and the quality score (unrounded fractions, 0 on an
    empty denominator)."""
    month_end = month_end or policy.month_end
    firsts = labelled.groupBy("batch_id").agg(utc_date(F.min("ingested_at")).alias("_d"))
    rows = labelled.join(firsts.filter(F.col("_d") <= F.lit(month_end)), "batch_id")

    def has(code: str) -> Column:
        return F.exists("errors", lambda e: e["error_code"] == code)

    gate = rows.agg(
        *monitoring.metric_aggregates(),
        F.count_if(has("MISSING_REQUIRED_FIELD")).alias("_missing"),
        F.count_if(has("DUPLICATE_IN_BATCH") | has("DUPLICATE_WITH_HISTORY")).alias("_dups"),
    )
    cut = F.lit(month_end)
    rates = pass_rates(loans.filter(F.col("accounting_date") <= cut), schedule,
                       entries.filter(F.col("accounting_date") <= cut))
    total = F.col("total_records")
    metrics = gate.select(
        _ratio(F.col("_missing"), total).alias("missing_rate"),
        _ratio(F.col("_dups"), total).alias("duplicate_rate"),
        _ratio(F.col("rejected_records"), total).alias("rejection_rate"),
        monitoring.metric_columns(policy)[-1].alias("quality_score"),
    )
    ledger = rates.select(
        _ratio(F.col("bad_txns"), F.col("txns")).alias("ledger_mismatch_rate"),
        _ratio(F.col("bad_loans"), F.col("loans")).alias("schedule_mismatch_rate"))
    return metrics.select(
        F.lit(month_end).alias("month_end"), "*",
        ledger.select("ledger_mismatch_rate").scalar().alias("ledger_mismatch_rate"),
        ledger.select("schedule_mismatch_rate").scalar().alias("schedule_mismatch_rate"),
    )


def lifecycle_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per stored table and breakdowns by status, type and arrears."""
    def rows(name: str) -> DataFrame:
        return tables[name].agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("rows").alias("metric"), F.lit(name).alias("category"), "value")

    def by(name: str, col: str) -> DataFrame:
        return tables[name].groupBy(F.col(col).alias("category")).agg(
            F.count(F.lit(1)).alias("value")).select(F.lit(col).alias("metric"), "category",
                                                     "value")

    parts = [rows(n) for n in ["loan_transactions", "repayment_schedule",
                               "repayment_transactions", "accounting_entries", "loan_transfers"]]
    parts += [by("loan_transactions", "loan_status"),
              by("repayment_transactions", "payment_status"),
              by("loan_transfers", "transfer_type")]
    parts.append(tables["repayment_schedule"].agg(
        F.count_if(F.col("installment_overdue_flag")).alias("value")).select(
        F.lit("overdue_installments").alias("metric"),
        F.lit(None).cast("string").alias("category"), "value"))
    return reduce(DataFrame.unionByName, parts)


LIFECYCLE_COUNTS_SQL = """
SELECT 'rows' AS metric, 'loan_transactions' AS category, count(*) AS value
FROM loan_transactions
UNION ALL SELECT 'rows', 'repayment_schedule', count(*) FROM repayment_schedule
UNION ALL SELECT 'rows', 'repayment_transactions', count(*) FROM repayment_transactions
UNION ALL SELECT 'rows', 'accounting_entries', count(*) FROM accounting_entries
UNION ALL SELECT 'rows', 'loan_transfers', count(*) FROM loan_transfers
UNION ALL SELECT 'loan_status', loan_status, count(*) FROM loan_transactions GROUP BY ALL
UNION ALL SELECT 'payment_status', payment_status, count(*) FROM repayment_transactions
          GROUP BY ALL
UNION ALL SELECT 'transfer_type', transfer_type, count(*) FROM loan_transfers GROUP BY ALL
UNION ALL SELECT 'overdue_installments', NULL, count(*) FILTER (WHERE installment_overdue_flag)
          FROM repayment_schedule
"""


def _pass_rates_sql(loan_filter: str, entry_filter: str) -> str:
    return f"""
ledger AS (
  SELECT count(*) AS txns,
         count(*) FILTER (WHERE net IS DISTINCT FROM 0 OR diff IS DISTINCT FROM 0) AS bad_txns
  FROM (SELECT transaction_id, sum(signed_amount) AS net,
               sum(debit_amount) - sum(credit_amount) AS diff
        FROM accounting_entries WHERE {entry_filter} GROUP BY transaction_id)
),
sched AS (
  SELECT count(DISTINCT l.loan_id) AS loans,
         count(DISTINCT l.loan_id) FILTER (
           WHERE (s.t - l.disbursement_amount) IS DISTINCT FROM 0) AS bad_loans
  FROM (SELECT * FROM loan_transactions WHERE {loan_filter}) l
  LEFT JOIN (SELECT loan_id, sum(due_principal) AS t FROM repayment_schedule GROUP BY loan_id) s
    ON l.loan_id = s.loan_id
)
"""


def _kpi_sql() -> str:
    return GATE_SQL_CTES + ", " + _pass_rates_sql("true", "true") + """,
b AS (
  SELECT batch_id, count(*) FILTER (WHERE has_strong) / count(*) AS rej,
         count(*) FILTER (WHERE has_soft_warning) / count(*) AS soft
  FROM lab GROUP BY batch_id
)
SELECT batch_id, 'quality_score' AS kpi, 100 - 70 * rej - 10 * soft AS value, 95.0 AS target,
       100 - 70 * rej - 10 * soft >= 95 AS met FROM b
UNION ALL SELECT batch_id, 'rejection_rate', rej, 0.05, rej < 0.05 FROM b
UNION ALL SELECT batch_id, 'soft_warning_rate', soft, 0.10, soft < 0.10 FROM b
UNION ALL SELECT NULL, 'ledger_pass_rate',
       CASE WHEN txns > 0 THEN 1 - bad_txns / txns ELSE 1.0 END, 1.0,
       CASE WHEN txns > 0 THEN 1 - bad_txns / txns ELSE 1.0 END >= 1.0 FROM ledger
UNION ALL SELECT NULL, 'schedule_pass_rate',
       CASE WHEN loans > 0 THEN 1 - bad_loans / loans ELSE 1.0 END, 1.0,
       CASE WHEN loans > 0 THEN 1 - bad_loans / loans ELSE 1.0 END >= 1.0 FROM sched
"""


def _monthly_monitoring_sql() -> str:
    cut = "DATE '2026-05-31'"
    return GATE_SQL_CTES + ", " + _pass_rates_sql(f"accounting_date <= {cut}",
                                                  f"accounting_date <= {cut}") + f""",
firsts AS (SELECT batch_id, CAST(timezone('UTC', min(ingested_at)) AS DATE) AS d
           FROM landed GROUP BY batch_id),
rows AS (SELECT lab.* FROM lab JOIN firsts USING (batch_id) WHERE d <= {cut}),
flags AS (
  SELECT r.batch_id, r.row_index, r.has_strong, r.has_soft_warning,
         EXISTS (SELECT 1 FROM log WHERE log.batch_id = r.batch_id
                 AND log.row_index = r.row_index AND error_code = 'MISSING_REQUIRED_FIELD') AS miss,
         EXISTS (SELECT 1 FROM log WHERE log.batch_id = r.batch_id
                 AND log.row_index = r.row_index
                 AND error_code IN ('DUPLICATE_IN_BATCH', 'DUPLICATE_WITH_HISTORY')) AS dup
  FROM rows r
)
SELECT {cut} AS month_end,
       coalesce(count(*) FILTER (WHERE miss) / nullif(count(*), 0), 0) AS missing_rate,
       coalesce(count(*) FILTER (WHERE dup) / nullif(count(*), 0), 0) AS duplicate_rate,
       coalesce(count(*) FILTER (WHERE has_strong) / nullif(count(*), 0), 0) AS rejection_rate,
       round_even(100 - 70 * coalesce(count(*) FILTER (WHERE has_strong) / nullif(count(*), 0), 0)
                  - 10 * coalesce(count(*) FILTER (WHERE has_soft_warning)
                                  / nullif(count(*), 0), 0), 2) AS quality_score,
       (SELECT coalesce(bad_txns / nullif(txns, 0), 0) FROM ledger) AS ledger_mismatch_rate,
       (SELECT coalesce(bad_loans / nullif(loans, 0), 0) FROM sched) AS schedule_mismatch_rate
FROM flags
"""


KPI_TARGETS_SQL = _kpi_sql()
MONTHLY_MONITORING_SQL = _monthly_monitoring_sql()
