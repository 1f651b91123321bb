"""Servicing and ledger: worked examples, and the balance laws on serviced output."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.operators import reconcile
from loanscope.operators import servicing as sv
from loanscope.plans import servicing as plans
from loanscope.policy import Policy
from tests.conftest import data_root


# Made-up loans and payments for the tests.
def loan(loan_id="LN1", amount="10000.00", rate="0.1200", term=6,
         date=dt.date(2025, 1, 31), status="active"):
    return (loan_id, "DISB20250131000001", "C1", "internal_core", date, date, D(amount), D(rate),
            term, status, "CA", None, None)


def payment(pid, loan_id, principal, interest, status="successful",
            at=dt.datetime(2025, 3, 1)):
    p, i = D(principal), D(interest)
    return (pid, loan_id, at.date(), at.date(), p + i, p, i, D("0"), status, at)


def test_flat_schedule_month_ends(spark):
    loans = spark.createDataFrame([loan()], schemas.LOAN_TRANSACTIONS)
    rows = sv.build_schedule(loans).orderBy("installment_no").collect()
    assert [r.due_principal for r in rows] == [D("1666.67")] * 5 + [D("1666.65")]
    assert {r.due_interest for r in rows} == {D("100.00")}
    assert [r.due_date for r in rows][:3] == [dt.date(2025, 2, 28), dt.date(2025, 3, 31),
                                             dt.date(2025, 4, 30)]
    assert sum(r.due_principal for r in rows) == D("10000.00")


def test_allocation_oldest_first_separate_pools(spark):
    loans = spark.createDataFrame([loan()], schemas.LOAN_TRANSACTIONS)
    pays = spark.createDataFrame([payment("P1", "LN1", "2000.00", "100.00"),
                                  payment("P1", "LN1", "2000.00", "100.00")],
                                 schemas.REPAYMENT_FEED)
    allocated = sv.allocate(sv.expand_schedule(sv.serviceable_loans(loans)),
                            sv.payment_totals(pays))
    rows = {r.installment_no: r for r in allocated.collect()}
    assert rows[1].installment_settled_flag
    assert rows[2].paid_principal == D("333.33") and rows[2].paid_interest == D("0.00")
    assert not rows[2].installment_settled_flag


def test_status_thresholds(spark):
    """Installments 119, 120 and 121 days overdue: defaulted, then written off."""
    as_of = dt.date(2025, 8, 1)
    loans = spark.createDataFrame([
        loan("LN119", date=dt.date(2025, 3, 4), term=1),
        loan("LN120", date=dt.date(2025, 3, 3), term=1),
        loan("LN121", date=dt.date(2025, 3, 2), term=1),
    ], schemas.LOAN_TRANSACTIONS)
    pays = spark.createDataFrame([], schemas.REPAYMENT_FEED)
    policy = Policy(as_of=as_of)
    serviced = sv.serviced_schedule(loans, pays, policy)
    days = {r.loan_id: r.overdue_days for r in serviced.collect()}
    assert days == {"LN119": 119, "LN120": 120, "LN121": 121}
    outcomes = {r.loan_id: r for r in sv.loan_outcomes(serviced, policy).collect()}
    assert [outcomes[k].loan_status for k in ("LN119", "LN120", "LN121")] == [
        "defaulted", "written_off", "written_off"]
    assert outcomes["LN120"].charge_off_date == dt.date(2025, 4, 3) + dt.timedelta(days=120)


def test_penalty_example(spark):
    loans = spark.createDataFrame([loan(amount="1000.00", term=1, date=dt.date(2025, 1, 1))],
                                  schemas.LOAN_TRANSACTIONS)
    pays = spark.createDataFrame([], schemas.REPAYMENT_FEED)
    due = dt.date(2025, 2, 1)
    row = sv.serviced_schedule(loans, pays, Policy(as_of=due + dt.timedelta(days=30))).collect()[0]
    assert row.overdue_days == 30 and row.overdue_interest_due == D("14.79")
    on_day = sv.serviced_schedule(loans, pays, Policy(as_of=due)).collect()[0]
    assert not on_day.installment_overdue_flag


def test_serviced_outputs_reconcile(spark):
    """On the job's own outputs the principal, ledger and overpayment checks
    find nothing (apart from repayments whose total differs from its parts)."""
    base = os.path.join(data_root(), "sf0.001")
    work = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{work}/servicing-test-{os.getpid()}"
    loans = plans.run_servicing(spark, base, out)
    schedule = spark.read.parquet(f"{out}/schedule")
    entries = spark.read.parquet(f"{out}/journal")
    assert reconcile.reconcile_principal(loans, schedule).count() == 0
    assert reconcile.reconcile_overpayment(schedule).count() == 0
    unbalanced = reconcile.reconcile_ledger(entries).select("transaction_id")
    payments = spark.read.parquet(f"{base}/repayment_transactions.parquet")
    odd_payments = reconcile.reconcile_payments(payments).select(
        F.col("repayment_transaction_id").alias("transaction_id"))
    assert unbalanced.join(odd_payments, "transaction_id", "left_anti").count() == 0
    statuses = {r.loan_status for r in loans.select("loan_status").distinct().collect()}
    assert {"active", "closed", "defaulted", "written_off"} <= statuses


def test_results_do_not_depend_on_partitioning(spark):
    base = os.path.join(data_root(), "sf0.001")
    a = plans.allocate_payments(spark, base).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = plans.allocate_payments(spark, base).collect()
        sales_b = plans.price_transfers(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(a) == sorted(b)
    assert sorted(sales_b) == sorted(plans.price_transfers(spark, base).collect())


def test_outstanding_by_vintage_region_sums_to_book(spark):
    base = os.path.join(data_root(), "sf0.001")
    serviced = plans.serviced(spark, base)
    by_group = sv.outstanding_by_vintage_region(serviced).agg(
        F.sum("outstanding_principal").alias("o"), F.sum("loan_count").alias("n")).collect()[0]
    direct = serviced.agg(
        F.sum(F.col("due_principal") - F.col("paid_principal")).alias("o"),
        F.count_distinct("loan_id").alias("n")).collect()[0]
    assert by_group.o == direct.o and by_group.n == direct.n


def test_vintage_loss_curve_ends_at_total_charge_offs(spark):
    base = os.path.join(data_root(), "sf0.01")
    curve = plans.vintage_loss_curve(spark, base).collect()
    last = {}
    for r in curve:
        last[r.vintage] = r
    total = sum(r.charged_off for r in last.values())
    direct = sum(r.charge_off_amount for r in plans.charge_offs(spark, base).collect())
    assert total == direct
    for a, b in zip(curve, curve[1:]):
        if a.vintage == b.vintage:
            assert b.charged_off >= a.charged_off


def test_roll_rates_sum_to_one_per_starting_bucket(spark):
    base = os.path.join(data_root(), "sf0.01")
    totals = defaultdict(float)
    for r in plans.delinquency_roll_rates(spark, base).collect():
        totals[(r.month, r.from_bucket)] += r.roll_rate
    assert totals and all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_conflicting_loans_are_set_aside(spark):
    base = os.path.join(data_root(), "sf0.01")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{ckpt}/conflicts-{os.getpid()}"
    book = plans.run_servicing(spark, base, out)
    conflicting = spark.read.parquet(f"{out}/conflicting_loans")
    ids = {r.loan_id for r in conflicting.select("loan_id").distinct().collect()}
    assert ids and not ids & {r.loan_id for r in book.select("loan_id").collect()}
    stored = spark.read.parquet(f"{base}/loan_transactions.parquet").select("loan_id").distinct()
    assert stored.count() == book.count() + len(ids)


def test_unmatched_payments_are_kept(spark):
    base = os.path.join(data_root(), "sf0.01")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{ckpt}/unmatched-{os.getpid()}"
    plans.run_servicing(spark, base, out)
    unmatched = spark.read.parquet(f"{out}/unmatched_payments").collect()
    assert any(r.loan_id is None for r in unmatched)
    assert all(r.payment_status == "successful" for r in unmatched)


def test_month_end_state_with_a_payment_cutoff(spark):
    loans = spark.createDataFrame([loan(term=3, date=dt.date(2025, 1, 15))],
                                  schemas.LOAN_TRANSACTIONS)
    pays = spark.createDataFrame([
        payment("P1", "LN1", "3333.33", "100.00", at=dt.datetime(2025, 2, 15)),
        payment("P2", "LN1", "3333.33", "100.00", at=dt.datetime(2025, 3, 15)),
    ], schemas.REPAYMENT_FEED)
    policy = Policy(as_of=dt.date(2025, 2, 28), payment_cutoff=dt.date(2025, 2, 28))
    rows = {r.installment_no: r for r in sv.serviced_schedule(loans, pays, policy).collect()}
    assert rows[1].installment_settled_flag and rows[2].paid_principal == D("0.00")
    everything = sv.serviced_schedule(loans, pays, Policy(as_of=dt.date(2025, 2, 28)))
    assert {r.installment_no: r.paid_principal for r in everything.collect()}[2] == D("3333.33")
