"""Journal reports on rows worked out by hand; all entries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from loanscope import schemas
from loanscope.operators import balances, completeness

D = dt.date


def leg(n, loan, kind, day, account, debit=0, credit=0):
    debit, credit = Decimal(debit), Decimal(credit)
    return (f"E{n}", f"T{n}", loan, kind, day, day, account, account, debit, credit, debit - credit)


def frame(spark, rows, table):
    return spark.createDataFrame(rows, schemas.STORED_TABLES[table])


@pytest.fixture(scope="module")
def accounts(spark):
    return frame(spark, schemas.ACCOUNTS, "chart_of_accounts")


def test_trial_balance_fills_months_and_unknown_accounts(spark, accounts):
    rows = [leg(1, "A", "disbursement", D(2026, 1, 31), "1301", debit=100),
            leg(2, "A", "disbursement", D(2026, 1, 31), "1002", credit=100),
            leg(3, "A", "repayment", D(2026, 3, 1), "1301", credit=130),
            leg(4, "A", "repayment", D(2026, 3, 1), "9999", debit=129)]
    entries = frame(spark, rows + rows[:1], "accounting_entries")
    found = balances.trial_balance(balances.monthly_movements(entries), accounts)
    got = {(r.month, r.account_code): r for r in found.collect()}
    assert len(got) == 3 * 11
    assert [tuple(got[m, "1301"])[4:] for m in ("2026-01", "2026-02", "2026-03")] == [
        (0, 100, 0, 100, False), (100, 0, 0, 100, False), (100, 0, 130, -30, True)]
    assert got["2026-03", "9999"].closing_balance == 129 and got["2026-03", "9999"].wrong_side is None
    assert got["2026-02", "1311"].account_type == "contra_asset" and got["2026-02", "1311"].wrong_side is False
    assert all(r.opening_balance + r.total_debit - r.total_credit == r.closing_balance for r in got.values())
    checks = {r.month: r.balanced for r in balances.month_checks(found).collect()}
    assert checks == {"2026-01": True, "2026-02": True, "2026-03": False}
    assert [r.entry_id for r in balances.legs_outside_chart(entries, accounts).collect()] == ["E4"]
    nothing = balances.monthly_movements(entries.where("false"))
    assert balances.trial_balance(nothing, accounts).count() == 0


def test_statements_of_one_huge_loan_among_small_ones(spark):
    rng = random.Random(4)
    rows = [leg(i, "HUGE" if rng.random() < 0.9 else f"L{i % 5}", rng.choice(["repayment", "disbursement"]),
                D(2026, 1, rng.randint(1, 9)), rng.choice(["1301", "1320", "1002"]),
                **{rng.choice(["debit", "credit"]): rng.randint(0, 90)}) for i in range(600)]
    entries = frame(spark, rows + rows[:20], "accounting_entries").repartition(6)
    running, want = {}, {}
    for r in sorted(rows, key=lambda r: (r[4], r[8] < r[9], r[0])):
        if r[6] != "1002":
            change = r[8] - r[9]
            total = running[r[2], r[6]] = running.get((r[2], r[6]), 0) + change
            want[r[0]] = (change, total, r[3] == "repayment" and r[6] == "1301" and change < 0 and total < 0)
    got = balances.loan_statements(entries).collect()
    assert {r.entry_id: (r.change, r.balance_after, r.exceeds_balance) for r in got} == want
    assert len(got) == len(want)


def test_missing_extra_and_changed_postings_are_reported_once(spark):
    day, late = D(2026, 2, 1), D(2026, 5, 2)
    money = Decimal
    loans = [(x, f"D{x}", "c", "internal_core", day, day, money(100), money("0.1"), 6, "written_off", "CA", day,
              money(40)) for x in ("A", "B", "C")]
    loans.append((*loans[0][:6], money(150), *loans[0][7:]))  # stored again with another amount
    schedule = [("A", 1, day, False, False, False, money(50), money(0), money(5), money(0), 0, money(0), money(0))]
    paid = [("P1", "A", day, money(30), "successful", 1), ("P1", "A", day, money(30), "successful", 2),
            ("P2", "A", late, money(9), "successful", 1), ("P3", "B", day, money(8), "failed", 1),
            ("P4", None, day, money(7), "successful", 1)]
    payments = [(i, loan, d, d, a, a, money(0), money(0), s, dt.datetime(2026, 3, n)) for i, loan, d, a, s, n in paid]
    transfers = [("T1", "C", day, "NPL", money(40), money(0), money("0.8"), "x")]  # sold for nothing
    entries = [leg(1, "A", "disbursement", day, "1301", debit=250), leg(2, "B", "disbursement", day, "1301", debit=99),
               leg(3, "C", "disbursement", day, "1301", debit=100), leg(4, "A", "interest_accrual", day, "1320", debit=5),
               leg(5, "A", "repayment", day, "1002", debit=30), leg(6, "A", "repayment", late, "1002", debit=9),
               leg(7, "X", "disbursement", day, "1301", debit=1), leg(8, "A", "charge_off", day, "7111", debit=40),
               leg(9, "B", "charge_off", day, "7111", debit=40), leg(10, "C", "charge_off", day, "1301", debit=40)]
    amounts = completeness.compared(
        completeness.source_events(*(frame(spark, rows + rows[:1], name) for rows, name in (
            (loans, "loan_transactions"), (schedule, "repayment_schedule"), (payments, "repayment_transactions"),
            (transfers, "loan_transfers")))),
        completeness.bookings(frame(spark, entries + entries[:3], "accounting_entries")))
    got = {(r.loan_id, r.transaction_type): (r.source_amount, r.booked_amount, r.difference, r.issue)
           for r in completeness.differing(amounts).collect()}
    assert got == {
        ("B", "disbursement"): (100, 99, -1, "amount_differs"), ("X", "disbursement"): (0, 1, 1, "no_source"),
        ("C", "charge_off"): (40, 0, -40, "not_booked"), (None, "repayment"): (7, 0, -7, "not_booked")}
    counts = {r.transaction_type: (r.compared_loans, r.differing_loans)
              for r in completeness.counts_by_type(amounts).collect()}
    assert counts["disbursement"] == (4, 2) and counts["interest_accrual"] == (1, 0)
