"""Servicing and ledger jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.operators import ledger
from loanscope.operators.audit import unique_payments
from loanscope.operators import servicing as sv
from loanscope.policy import DEFAULT, Policy
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, write_and_read, write_table


def serviced(spark: SparkSession, base: str, policy: Policy = DEFAULT) -> DataFrame:
    t = Tables(spark, base)
    return sv.serviced_schedule(t.loan_transactions, t.repayment_transactions, policy)


def build_schedule(spark: SparkSession, base: str) -> DataFrame:
    return sv.build_schedule(Tables(spark, base).loan_transactions)


def build_schedule_declining(spark: SparkSession, base: str) -> DataFrame:
    return sv.build_schedule_declining(Tables(spark, base).loan_transactions)


def allocate_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    expanded = sv.expand_schedule(sv.serviceable_loans(t.loan_transactions))
    allocated = sv.allocate(expanded, sv.payment_totals(t.repayment_transactions))
    return allocated.select("loan_id", "installment_no", "due_date", "due_principal",
                            "paid_principal", "due_interest", "paid_interest",
                            "installment_settled_flag")


def accrue_overdue(spark: SparkSession, base: str) -> DataFrame:
    return serviced(spark, base).select(
        "loan_id", "installment_no", "due_date", "installment_settled_flag",
        "installment_overdue_flag", "overdue_days", "overdue_interest_due")


def flag_overdue_loans(spark: SparkSession, base: str) -> DataFrame:
    return serviced(spark, base).select(
        "loan_id", "installment_no", "installment_overdue_flag", "loan_overdue_flag")


def loan_status(spark: SparkSession, base: str) -> DataFrame:
    return sv.loan_status(sv.loan_outcomes(serviced(spark, base)))


def charge_offs(spark: SparkSession, base: str) -> DataFrame:
    return sv.charge_offs(sv.loan_outcomes(serviced(spark, base)))


def _priced(t: Tables, outcomes: DataFrame) -> DataFrame:
    return sv.price_transfers(sv.sale_candidates(sv.updated_loans(t.loan_transactions, outcomes),
                                                 outcomes), t.transfer_terms)


def price_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    outcomes = sv.loan_outcomes(sv.serviced_schedule(t.loan_transactions,
                                                     t.repayment_transactions))
    return _priced(t, outcomes)


def post_disbursements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_disbursements(sv.serviceable_loans(t.loan_transactions),
                                     t.chart_of_accounts)


def post_interest(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_interest(sv.build_schedule(t.loan_transactions), t.chart_of_accounts)


def post_overdue_interest(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_overdue_interest(serviced(spark, base), t.chart_of_accounts)


def post_repayments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_repayments(t.repayment_transactions, t.chart_of_accounts)


def post_charge_offs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_charge_offs(sv.charge_offs(sv.loan_outcomes(serviced(spark, base))),
                                   t.chart_of_accounts)


def post_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.post_transfers(t.loan_transfers, t.chart_of_accounts)


def _journal_of(t: Tables, schedule: DataFrame, outcomes: DataFrame,
               transfers: DataFrame) -> DataFrame:
    accounts = t.chart_of_accounts
    return ledger.journal([
        ledger.post_disbursements(sv.serviceable_loans(t.loan_transactions), accounts),
        ledger.post_interest(schedule, accounts),
        ledger.post_overdue_interest(schedule, accounts),
        ledger.post_repayments(t.repayment_transactions, accounts),
        ledger.post_charge_offs(sv.charge_offs(outcomes), accounts),
        ledger.post_transfers(transfers, accounts),
    ])


def journal(spark: SparkSession, base: str) -> DataFrame:
    """The serviced journal, written partitioned by accounting month by the
    servicing job and read back."""
    work = new_work_dir(spark, "journal")
    run_servicing(spark, base, work)
    return spark.read.schema(JOURNAL_SCHEMA).parquet(f"{work}/journal").select(
        *ledger.JOURNAL_COLUMNS)


JOURNAL_SCHEMA = T.StructType([
    T.StructField(c, T.DecimalType(25, 2) if c.endswith("_amount") else
                  T.DateType() if c.endswith("_date") else T.StringType())
    for c in ledger.JOURNAL_COLUMNS] + [T.StructField("accounting_month", T.StringType())])


def run_servicing(spark: SparkSession, base: str, out: str,
                  policy: Policy = DEFAULT) -> DataFrame:
    """The whole servicing job as of ``policy.as_of``.

    Writes ``schedule``, ``loans``, ``transfers`` and ``journal`` (partitioned
    by accounting month) under ``out``, the stored rows of loan ids whose rows
    disagree under ``conflicting_loans`` and successful payments that reach
    no serviceable loan under ``unmatched_payments``; each is overwritten, so
    a rerun for the same date replaces the outputs.  The serviced schedule,
    with its loan columns, is written once (``schedule_detail``) and every later
    output reads it back, which also cuts the lineage.
    """
    t = Tables(spark, base)
    # Loans stored with conflicting rows cannot be serviced; they are set aside
    # for review rather than dropped silently.
    conflicting = t.loan_transactions.join(sv.conflicting_loans(t.loan_transactions), "loan_id",
                                           "left_semi")
    write_table(conflicting, f"{out}/conflicting_loans")
    # Successful payments that reach no serviceable loan (no loan id, an
    # unknown one, or a conflicting loan) are kept for follow-up as well.
    book_ids = sv.serviceable_loans(t.loan_transactions).select("loan_id")
    paid = unique_payments(t.repayment_transactions).filter(
        F.col("payment_status") == "successful")
    unmatched = paid.filter(F.col("loan_id").isNull()).unionByName(
        paid.filter(F.col("loan_id").isNotNull()).join(book_ids, "loan_id", "left_anti")
        .select(*paid.columns))
    write_table(unmatched, f"{out}/unmatched_payments")
    schedule = sv.serviced_schedule(t.loan_transactions, t.repayment_transactions, policy)
    schedule = write_and_read(schedule, f"{out}/schedule_detail")
    write_table(sv.schedule_table(schedule), f"{out}/schedule")
    outcomes = sv.loan_outcomes(schedule, policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loans = write_and_read(sv.updated_loans(t.loan_transactions, outcomes), f"{out}/loans")
        transfers = write_and_read(
            sv.price_transfers(sv.sale_candidates(loans, outcomes), t.transfer_terms),
            f"{out}/transfers")
        entries = _journal_of(t, schedule, outcomes, transfers).withColumn(
            "accounting_month", F.date_format("accounting_date", "yyyy-MM"))
        write_table(entries, f"{out}/journal", ["accounting_month"], whole=True, gather=True)
    finally:
        outcomes.unpersist()
    return loans


def service_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return run_servicing(spark, base, new_work_dir(spark, "service_portfolio"))


def outstanding_by_vintage_region(spark: SparkSession, base: str) -> DataFrame:
    return sv.outstanding_by_vintage_region(serviced(spark, base))


def vintage_loss_curve(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    schedule = sv.serviced_schedule(t.loan_transactions, t.repayment_transactions)
    return sv.vintage_loss_curve(sv.serviceable_loans(t.loan_transactions),
                                 sv.loan_outcomes(schedule))


def delinquency_roll_rates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    states = sv.month_end_delinquency(t.loan_transactions, t.repayment_transactions)
    return sv.delinquency_roll_rates(states)
