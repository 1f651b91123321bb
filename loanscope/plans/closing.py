"""Month-end jobs over the journal: trial balance, statements and completeness."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import balances, completeness
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, write_and_read, write_table


def run_trial_balance(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The month-end close.  Writes under ``out`` the monthly ``movements``, the
    ``trial_balance``, ``month_checks`` (whether each month's debits equal its credits) and
    ``legs_outside_chart``; a rerun replaces them.  Returns the trial balance."""
    t = Tables(spark, base)
    moved = write_and_read(balances.monthly_movements(t.accounting_entries), f"{out}/movements")
    found = write_and_read(balances.trial_balance(moved, t.chart_of_accounts), f"{out}/trial_balance")
    write_table(balances.month_checks(found), f"{out}/month_checks")
    write_table(balances.legs_outside_chart(t.accounting_entries, t.chart_of_accounts),
                f"{out}/legs_outside_chart")
    return found


def trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """The ledger's trial balance per accounting month and account."""
    return run_trial_balance(spark, base, new_work_dir(spark, "trial_balance"))


def loan_statements(spark: SparkSession, base: str) -> DataFrame:
    """Every movement of each loan's receivables with the balance after it."""
    return balances.loan_statements(Tables(spark, base).accounting_entries)


def run_journal_completeness(spark: SparkSession, base: str, out: str,
                             as_of: dt.date = completeness.AS_OF) -> DataFrame:
    """Compare all recorded events with the journal.  Writes under ``out`` the loans that
    ``differ`` and the ``counts`` of compared and differing loans per transaction type."""
    t = Tables(spark, base)
    amounts = completeness.compared(
        completeness.source_events(t.loan_transactions, t.repayment_schedule, t.repayment_transactions,
                                   t.loan_transfers, as_of),
        completeness.bookings(t.accounting_entries, as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(completeness.counts_by_type(amounts), f"{out}/counts")
        return write_and_read(completeness.differing(amounts), f"{out}/differ")
    finally:
        amounts.unpersist()


def reconcile_events_to_journal(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose disbursement, accruals, repayments, charge-off or sale the journal misses,
    has without a source, or has for another amount."""
    return run_journal_completeness(spark, base, new_work_dir(spark, "reconcile_events_to_journal"))
