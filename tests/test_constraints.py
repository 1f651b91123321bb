"""Table-constraint audits fire on rows built to break them, and the CSV
reader numbers rows by file position."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from loanscope import schemas
from loanscope.operators import constraints
from loanscope.plans import gate as gate_plans
from loanscope.sources.tables import conform, read_incoming_csv, read_table, write_table
from tests.conftest import data_root


def core_tables(spark):
    # Made-up rows, each built to break one declared constraint.
    day = dt.date(2025, 1, 1)
    loans = spark.createDataFrame([
        ("LN1", "DISB20250101000001", "C1", "internal_core", day, day, D("100.00"), D("0.1000"),
         12, "active", "CA", None, None),
        ("LN1", "DISB20250101000001", "C1", "partner", day, day, D("-1.00"), D("0.4500"),
         0, "WRITTEN_OFF", "TOOLONG", None, None),
        ("LN2", "DISB2025010100000", None, "internal_core", day, day, D("100.00"), D("0.1000"),
         12, "active", None, None, None),
    ], schemas.LOAN_TRANSACTIONS)
    schedule = spark.createDataFrame([
        ("LN1", 1, day, False, False, False, D("10"), D("-1"), D("1"), D("0"), 0, D("0"), D("0")),
        ("LN9", 1, day, False, False, False, D("10"), D("0"), D("1"), D("0"), 0, D("0"), D("0")),
    ], schemas.REPAYMENT_SCHEDULE)
    payments = spark.createDataFrame([
        ("P1", None, day, day, D("0"), D("0"), D("0"), D("0"), "SUCCESS"),
    ], schemas.REPAYMENT_TRANSACTIONS)
    entries = spark.createDataFrame([
        ("E1", "T1", "LN1", "accrual", day, day, "1002", "Cash", D("1"), D("0"), D("1")),
    ], schemas.ACCOUNTING_ENTRIES)
    transfers = spark.createDataFrame([
        ("TR1", "LN1", day, "NPL", D("10"), D("10"), D("1.0000"), "x" * 88),
    ], schemas.LOAN_TRANSFERS)
    return {"loan_transactions": loans, "repayment_schedule": schedule,
            "repayment_transactions": payments, "accounting_entries": entries,
            "loan_transfers": transfers}


def keys(df):
    return {(r.table_name, r.constraint_name, r.row_key) for r in df.collect()}


def test_every_constraint_kind_fires(spark):
    t = core_tables(spark)
    assert ("loan_transactions", "not_null_customer_id", "LN2") in keys(
        constraints.constraint_not_null(t))
    assert ("repayment_transactions", "not_null_loan_id", "P1") in keys(
        constraints.constraint_not_null(t))
    uniq = {(r.constraint_name, r.row_key, r.occurrence_count)
            for r in constraints.constraint_unique(t).collect()}
    assert ("uq_loan_id", "LN1", 2) in uniq and ("pk_disbursement_id", "DISB20250101000001", 2) in uniq
    assert ("repayment_schedule", "fk_loan_id", "LN9|1") in keys(
        constraints.constraint_foreign_key(t))
    rng = keys(constraints.constraint_range(t))
    for name in ["chk_disbursement_amount", "chk_interest_rate", "chk_term_months"]:
        assert ("loan_transactions", name, "LN1") in rng
    assert ("repayment_schedule", "chk_paid_principal", "LN1|1") in rng
    assert ("loan_transfers", "chk_discount_rate", "TR1") in rng
    dom = {(r.constraint_name, r.value) for r in constraints.constraint_domain(t).collect()}
    assert {("chk_source_system", "partner"), ("chk_loan_status", "WRITTEN_OFF"),
            ("chk_payment_status", "SUCCESS"), ("chk_transaction_type", "accrual")} <= dom
    shape = keys(constraints.constraint_shape(t))
    assert ("loan_transactions", "chk_disbursement_id_format", "LN2") in shape
    assert ("loan_transactions", "len_region", "LN1") in shape
    assert ("loan_transfers", "len_counterparty", "TR1") in shape


def test_conform_quarantines_uncastable_values(spark):
    raw = spark.createDataFrame(
        [("LN1", "12", "2025-01-01"), ("LN2", "twelve", "2025-01-01")],
        "loan_id string, term_months string, transaction_date string")
    good, bad = conform(raw, "loan_transactions")
    assert [r.loan_id for r in good.collect()] == ["LN1"]
    assert [(r.loan_id, r.failed_columns) for r in bad.collect()] == [("LN2", ["term_months"])]
    assert good.schema["term_months"].dataType == schemas.LOAN_TRANSACTIONS["term_months"].dataType


def test_csv_batches_are_numbered_by_position(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    header = ",".join(schemas.LOAN_FIELDS)
    for batch, n in [(7, 5), (8, 3)]:
        with open(os.path.join(folder, f"batch_{batch}.csv"), "w") as f:
            f.write(header + "\n")
            for i in range(n):
                f.write(f"LN{batch}{i},DISB2026050100000{i},C,internal_core,2026-05-01,"
                        f"2026-05-01,{1000 + i},0.1,12,active,CA\n")
    rows = read_incoming_csv(spark, folder).collect()
    got = sorted((r.batch_id, r.row_index, r.loan_id) for r in rows)
    assert got == [(7, i, f"LN7{i}") for i in range(5)] + [(8, i, f"LN8{i}") for i in range(3)]


def test_gate_job_over_csv_batches(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    header = ",".join(schemas.LOAN_FIELDS)
    rows = {
        1: ["LN1,DISB20260501000001,C,internal_core,2026-05-01,2026-05-01,1000,0.1,12,active,CA",
            "LN2,DISB20260501000001,C,internal_core,2026-05-01,2026-05-01,1000,0.1,12,active,CA",
            "LN3,DISB20260501000003,C,internal_core,2026-05-01,2026-05-01,-5,0.1,12,active,"],
        2: ["LN4,DISB20260502000004,C,partner_platform,2026-05-02,2026-05-02,900,0.2,6,active,NY"],
    }
    for batch, lines in rows.items():
        with open(os.path.join(folder, f"batch_{batch}.csv"), "w") as f:
            f.write("\n".join([header] + lines) + "\n")
    out = tempfile.mkdtemp(prefix="gate-out-")
    base = os.path.join(data_root(), "sf0.001")
    lab = {(r.batch_id, r.row_index): r for r in
           gate_plans.run_gate_on_csv(spark, folder, base, out).collect()}
    assert [lab[(1, i)].validation_status for i in range(3)] == ["rejected"] * 3
    assert lab[(1, 2)].has_soft_warning and lab[(2, 0)].validation_status == "accepted"


def test_csv_round_trip_of_core_tables(spark):
    base = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="csv-tables-")
    for name in ["loan_transactions", "repayment_schedule", "loan_transfers"]:
        stored = read_table(spark, base, name)
        write_table(stored, f"{folder}/{name}", fmt="csv")
        back = read_table(spark, folder, name, fmt="csv")
        assert sorted(back.collect(), key=repr) == sorted(stored.collect(), key=repr), name
