"""True cost of loans, unapplied payments and loss allowance; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from loanscope import schemas
from loanscope.operators import receivables as rv
from loanscope.operators import servicing as sv
from loanscope.plans import receivables
from tests.conftest import assert_same_rows, data_root, duck

D = dt.date


def loan(name, amount, rate, term, day=D(2026, 1, 10), source="internal_core"):
    return (name, f"D{name}", "c", source, day, day, Decimal(amount), Decimal(rate), term, "active", "CA", None, None)


def payment(name, loan_id, day, principal, interest, status="successful"):
    p, i = Decimal(principal), Decimal(interest)
    return (name, loan_id, day, day, p + i, p, i, Decimal(0), status, dt.datetime(2026, 5, 1))


def frame(spark, rows, table):
    return spark.createDataFrame(rows, schemas.STORED_TABLES[table])


def test_effective_rate_makes_installments_worth_the_amount(spark):
    rows = [loan("A", 12000, "0.24", 12), loan("B", 12000, "0", 12), loan("C", "999.99", "0.05", 7),
            loan("D", 5000, "9.5", 60), loan("E", 100, "0.3", 1), loan("F", 0, "0.3", 6), loan("G", 100, "0.3", 0),
            loan("H", 100, "0.3", 6), loan("H", 200, "0.3", 6), loan("I", 1000000, "0.0001", 360)]
    loans = frame(spark, rows + rows[:1], "loan_transactions")
    rates = rv.effective_rates(loans)
    got = {r.loan_id: r for r in rates.collect()}
    assert set(got) == set("ABCDEI")
    assert got["A"].effective_rate == pytest.approx(0.4170, abs=5e-5) and got["A"].above_cap
    assert got["B"].effective_rate == 0 and not got["B"].above_cap
    assert got["E"].effective_rate == pytest.approx(0.3)
    due = {}
    for r in sv.build_schedule(loans).collect():
        due.setdefault(r.loan_id, []).append((r.installment_no, float(r.due_principal + r.due_interest)))
    for name, r in got.items():
        worth = sum(x / (1 + r.effective_rate / 12) ** n for n, x in due[name])
        assert worth == pytest.approx(float(r.disbursement_amount), rel=1e-10), name
    (source,) = rv.above_cap_by_source(rates).collect()
    assert tuple(source) == ("internal_core", 2, 17000)


def test_unapplied_payments_find_their_only_loan(spark):
    loans = [loan("A", 1200, "0.12", 12), loan("B", 600, "0.12", 6, D(2026, 2, 1)), loan("C", 600, "0.12", 6, D(2026, 3, 1)),
             loan("D", 600, "0.12", 6, D(2026, 1, 1)), loan("D", 601, "0.12", 6, D(2026, 1, 1))]
    rows = [payment("known", "A", D(2026, 4, 1), 1, 0), payment("none", None, D(2026, 4, 1), 55, 5),
            payment("early", "?", D(2026, 2, 15), 100, 6), payment("late", None, D(2026, 4, 1), 100, 6),
            payment("late2", None, D(2026, 4, 1), 100, 6), payment("first", "", D(2026, 1, 31), 100, 6),
            payment("A rest", None, D(2026, 4, 1), 99, 12), payment("failed", None, D(2026, 4, 1), 100, 6, "failed")]
    found = rv.match_unapplied(frame(spark, rows + rows[:4], "repayment_transactions"),
                               frame(spark, loans, "loan_transactions"))
    assert {r.repayment_transaction_id: (r.stored_loan_id, r.candidate_count, r.matched_loan_id)
            for r in found.collect()} == {
        "none": (None, 0, None), "early": ("?", 1, "B"), "late": (None, 2, None), "late2": (None, 2, None),
        "first": ("", 0, None), "A rest": (None, 1, "A")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unapplied_payments_match_sql(spark, scale):
    base = os.path.join(data_root(), scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(receivables.match_unapplied_payments(spark, base), duck(base), rv.MATCH_UNAPPLIED_PAYMENTS_SQL)


def test_loss_probabilities_follow_all_paths():
    moves = [("Current", "Current", 6), ("Current", "1-30 DPD", 2), ("Current", "Paid off", 2),
             ("1-30 DPD", "120+ DPD", 1), ("1-30 DPD", "Current", 3), ("120+ DPD", "Current", 9)]
    assert rv.loss_probabilities(moves, 1)["Current"] == 0
    assert rv.loss_probabilities(moves, 1)["1-30 DPD"] == 0.25
    assert rv.loss_probabilities(moves, 2)["Current"] == pytest.approx(0.05)
    assert rv.loss_probabilities(moves, 3)["Current"] == pytest.approx(0.6 * 0.05 + 0.2 * 0.25)
    longer = [rv.loss_probabilities(moves, h)["Current"] for h in range(20)]
    assert longer == sorted(longer)


def test_allowance_covers_loans_still_on_the_book(spark):
    loans = frame(spark, [loan(x, 1200, "0.12", 12) for x in "ABCDE"], "loan_transactions")
    paid = frame(spark, [payment("1", "A", D(2026, 4, 30), 300, 0), payment("2", "B", D(2026, 4, 1), 1200, 0),
                         payment("3", "C", D(2026, 5, 1), 1200, 0)], "repayment_transactions")
    transfers = frame(spark, [(f"T{x}", x, day, "ABS", Decimal(1), Decimal(1), Decimal(0), "x")
                              for x, day in (("D", D(2026, 4, 30)), ("E", D(2026, 5, 1)))], "loan_transfers")
    lost = spark.createDataFrame([("61-90 DPD", 0.5)], "bucket string, loss_probability double")
    found = rv.allowance(sv.month_end_delinquency(loans, paid), loans, transfers, lost, D(2026, 4, 30))
    assert {r.loan_id: tuple(r)[2:] for r in found.collect()} == {
        "A": ("Current", 900, 0, 0), "C": ("61-90 DPD", 1200, 0.5, 600), "E": ("61-90 DPD", 1200, 0.5, 600)}
