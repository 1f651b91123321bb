"""The gate and payment allocation against plain-Python versions of the same rules,
run over whole test tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from loanscope import schemas
from loanscope.operators import servicing as sv
from loanscope.plans import gate as gate_plans
from loanscope.plans import servicing as service_plans
from loanscope.sources.tables import Tables
from tests.conftest import data_root

TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
          "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
FIELDS = ["loan_id", "disbursement_id", "customer_id", "source_system", "transaction_date",
          "accounting_date", "disbursement_amount", "interest_rate", "term_months", "loan_status"]


def absent(v):
    return v is None or v in TOKENS


def missing(v):
    return absent(v) or v.strip() == ""


def number(v):
    if absent(v):
        return None
    core = v.strip()
    if not NUMBER.fullmatch(core):
        return None
    x = float(core)
    return x if math.isfinite(x) else None


def expected_log(rows, stored_ids):
    by_batch = defaultdict(Counter)
    for r in rows:
        if not missing(r["disbursement_id"]):
            by_batch[r["batch_id"]][r["disbursement_id"]] += 1
    out = set()
    for r in rows:
        key = (r["batch_id"], r["row_index"])
        for f in FIELDS:
            if missing(r[f]):
                out.add(key + (f, "MISSING_REQUIRED_FIELD"))
        amount, rate, ident = r["disbursement_amount"], r["interest_rate"], r["disbursement_id"]
        if number(amount) is not None and number(amount) <= 0:
            out.add(key + ("disbursement_amount", "INVALID_AMOUNT"))
        if not absent(amount) and number(amount) is None:
            out.add(key + ("disbursement_amount", "INVALID_AMOUNT_TYPE"))
        if number(rate) is not None and not (0 < number(rate) <= 0.36):
            out.add(key + ("interest_rate", "INVALID_INTEREST_RATE"))
        if not absent(rate) and number(rate) is None:
            out.add(key + ("interest_rate", "INVALID_INTEREST_RATE_TYPE"))
        if not absent(ident) and not re.fullmatch(r"DISB[0-9]{14}", ident, re.ASCII):
            out.add(key + ("disbursement_id", "INVALID_DISBURSEMENT_ID_FORMAT"))
        if not missing(ident) and by_batch[r["batch_id"]][ident] > 1:
            out.add(key + ("disbursement_id", "DUPLICATE_IN_BATCH"))
        if not missing(ident) and ident in stored_ids:
            out.add(key + ("disbursement_id", "DUPLICATE_WITH_HISTORY"))
        if missing(r["region"]):
            out.add(key + ("region", "MISSING_OPTIONAL_FIELD"))
    return out


def test_gate_matches_plain_python(spark):
    for scale in ["sf0.01", "odd"]:
        base = os.path.join(data_root(), scale)
        t = Tables(spark, base)
        landed = {}
        for r in t.incoming_loans.collect():
            landed[(r.batch_id, r.row_index)] = r.asDict()
        stored = {r.disbursement_id for r in t.loan_transactions.select("disbursement_id").collect()}
        want = expected_log(list(landed.values()), stored)
        got = {(r.batch_id, r.row_index, r.field, r.error_code)
               for r in gate_plans.validation_error_log(spark, base).collect()}
        assert got == want, scale
        strong_rows = {k[:2] for k in want if k[3] != "MISSING_OPTIONAL_FIELD"}
        for m in gate_plans.batch_quality_metrics(spark, base).collect():
            keys = [k for k in landed if k[0] == m.batch_id]
            rejected = sum(1 for k in keys if k in strong_rows)
            assert (m.total_records, m.rejected_records) == (len(keys), rejected)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def python_schedule(t):
    """Oldest-first allocation with a loop over payments and installments."""
    loans, rows_of = defaultdict(set), {}
    for r in t.loan_transactions.collect():
        loans[r.loan_id].add(tuple(r))
        rows_of[r.loan_id] = r
    first = {}
    for r in sorted(t.repayment_transactions.collect(), key=lambda r: r.ingested_at):
        first.setdefault(r.repayment_transaction_id, r)
    pays = defaultdict(list)
    for r in first.values():
        if r.payment_status == "successful" and r.loan_id is not None:
            pays[r.loan_id].append(r)
    want = {}
    for loan_id, rows in loans.items():
        if len(rows) != 1:
            continue
        row = rows_of[loan_id]
        term = row.term_months
        p = cents(row.disbursement_amount / term)
        i = cents(row.disbursement_amount * row.interest_rate / 12)
        due_p = [p] * (term - 1) + [row.disbursement_amount - (term - 1) * p]
        paid_p, paid_i = [Decimal("0")] * term, [Decimal("0")] * term
        for pay in pays.get(loan_id, []):
            left_p, left_i = pay.repayment_principal, pay.repayment_interest
            for n in range(term):
                take = min(due_p[n] - paid_p[n], left_p)
                paid_p[n] += take
                left_p -= take
                take = min(i - paid_i[n], left_i)
                paid_i[n] += take
                left_i -= take
        for n in range(term):
            want[(loan_id, n + 1)] = (add_months(row.accounting_date, n + 1), due_p[n], paid_p[n],
                                      i, paid_i[n], paid_p[n] >= due_p[n] and paid_i[n] >= i)
    return want, rows_of


def test_allocation_matches_oldest_first_loop(spark):
    base = os.path.join(data_root(), "sf0.001")
    want, _ = python_schedule(Tables(spark, base))
    got = {(r.loan_id, r.installment_no): (r.due_date, r.due_principal, r.paid_principal,
                                           r.due_interest, r.paid_interest,
                                           r.installment_settled_flag)
           for r in service_plans.allocate_payments(spark, base).collect()}
    assert got == want


def test_status_charge_off_and_sales_match_plain_python(spark):
    base = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, base)
    schedule, rows_of = python_schedule(t)
    as_of = dt.date(2026, 5, 4)
    per_loan = defaultdict(list)
    for (loan_id, n), v in schedule.items():
        per_loan[loan_id].append((n, *v))
    status, charge = {}, {}
    for loan_id, items in per_loan.items():
        rate = rows_of[loan_id].interest_rate
        days_all, unpaid_all, penalty, severe = [], Decimal("0"), Decimal("0"), []
        for n, due_date, due_p, paid_p, due_i, paid_i, settled in items:
            unpaid = due_p - paid_p
            unpaid_all += max(unpaid, Decimal("0"))
            overdue = not settled and due_date < as_of and unpaid > 0
            days = (as_of - due_date).days if overdue else 0
            days_all.append(days)
            if overdue:
                penalty += cents(unpaid * rate * Decimal("1.5") * days / 365)
            if days >= 120:
                severe.append(due_date)
        if all(it[-1] for it in items):
            status[loan_id] = "closed"
        elif max(days_all) >= 120:
            status[loan_id] = "written_off"
            charge[loan_id] = (min(severe) + dt.timedelta(days=120), unpaid_all + penalty)
        elif max(days_all) > 0:
            status[loan_id] = "defaulted"
        else:
            status[loan_id] = "active"
    got = {r.loan_id: r.loan_status for r in service_plans.loan_status(spark, base).collect()}
    assert got == status
    got_co = {r.loan_id: (r.charge_off_date, r.charge_off_amount)
              for r in service_plans.charge_offs(spark, base).collect()}
    assert got_co == charge
    terms = defaultdict(list)
    for r in t.transfer_terms.collect():
        terms[r.loan_id].append(r)
    sales = []
    for loan_id in sorted(status):
        if len(terms.get(loan_id, [])) != 1:
            continue
        term, row = terms[loan_id][0], rows_of[loan_id]
        if status[loan_id] == "written_off":
            date, amount = charge[loan_id]
            face = row.disbursement_amount if not amount else cents(amount)
            sales.append((loan_id, date + dt.timedelta(days=term.lag_days), "NPL", face, term))
        elif status[loan_id] == "defaulted":
            sales.append((loan_id, row.accounting_date + dt.timedelta(days=term.lag_days), "ABS",
                          row.disbursement_amount, term))
    want = [(f"TRF{k + 1:06d}", loan_id, date, kind, face,
             cents(face * (1 - term.discount_rate)), term.discount_rate, term.counterparty)
            for k, (loan_id, date, kind, face, term) in enumerate(sales)]
    got_sales = sorted(tuple(r) for r in service_plans.price_transfers(spark, base).collect())
    assert got_sales == want


def test_allocation_on_random_loans_and_payment_orders(spark):
    """Random loans with payments split, repeated, shuffled and overpaid: the
    closed form equals the oldest-first loop for every installment."""
    import random


    rng = random.Random(11)
    loans, pays = [], []
    day = dt.date(2025, 1, 31)
    for k in range(150):
        amount = Decimal(rng.randint(1, 4_000_000)) / 100
        rate = Decimal(rng.randint(1, 3600)) / 10000
        term = rng.choice([1, 2, 3, 6, 12, 18, 24, 36])
        loan_id = f"L{k:04d}"
        loans.append((loan_id, f"DISB20250131{k:06d}", "C", "internal_core", day, day, amount,
                      rate, term, "active", "CA", None, None))
        for j in range(rng.randint(0, 8)):
            p = Decimal(rng.randint(0, int(amount * 100 // max(term, 1)) * 2)) / 100
            i = Decimal(rng.randint(0, 20000)) / 100
            status = rng.choice(["successful", "successful", "failed", "reversed"])
            at = dt.datetime(2025, 2, 1) + dt.timedelta(days=rng.randint(0, 400))
            pays.append((f"P{k}-{j}", loan_id, at.date(), at.date(), p + i, p, i, Decimal("0"),
                         status, at))
    rng.shuffle(pays)
    loans_df = spark.createDataFrame(loans, schemas.LOAN_TRANSACTIONS)
    pays_df = spark.createDataFrame(pays + pays[:20], schemas.REPAYMENT_FEED)
    got = {(r.loan_id, r.installment_no): (r.paid_principal, r.paid_interest)
           for r in sv.allocate(sv.expand_schedule(sv.serviceable_loans(loans_df)),
                                sv.payment_totals(pays_df)).collect()}
    by_loan = defaultdict(list)
    for p in pays:
        if p[8] == "successful":
            by_loan[p[1]].append(p)
    for loan_id, _, _, _, _, _, amount, rate, term, *_ in loans:
        reg_p, reg_i = cents(amount / term), cents(amount * rate / 12)
        due_p = [reg_p] * (term - 1) + [amount - (term - 1) * reg_p]
        paid_p, paid_i = [Decimal("0")] * term, [Decimal("0")] * term
        for p in by_loan[loan_id]:
            left_p, left_i = p[5], p[6]
            for n in range(term):
                take = min(due_p[n] - paid_p[n], left_p)
                paid_p[n], left_p = paid_p[n] + take, left_p - take
                take = min(reg_i - paid_i[n], left_i)
                paid_i[n], left_i = paid_i[n] + take, left_i - take
        for n in range(term):
            assert got[(loan_id, n + 1)] == (paid_p[n], paid_i[n]), (loan_id, n + 1)


def month_ends(start: dt.date, end: dt.date):
    y, m = start.year, start.month
    while True:
        last = dt.date(y, m, calendar.monthrange(y, m)[1])
        if last > end:
            return
        yield last
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def test_month_end_delinquency_matches_loop(spark):
    base = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, base)
    groups = defaultdict(set)
    rows_of = {}
    for r in t.loan_transactions.collect():
        groups[r.loan_id].add(tuple(r))
        rows_of[r.loan_id] = r
    first = {}
    for r in sorted(t.repayment_transactions.collect(), key=lambda r: r.ingested_at):
        first.setdefault(r.repayment_transaction_id, r)
    pays = defaultdict(list)
    for r in first.values():
        if r.payment_status == "successful" and r.loan_id is not None:
            pays[r.loan_id].append(r)
    end = dt.date(2026, 4, 30)
    want = {}
    for loan_id, versions in groups.items():
        row = rows_of[loan_id]
        if len(versions) != 1 or row.term_months <= 0 or row.disbursement_amount <= 0:
            continue
        term, amount = row.term_months, row.disbursement_amount
        p = cents(amount / term)
        due = [p] * (term - 1) + [amount - (term - 1) * p]
        for m in month_ends(row.accounting_date, end):
            paid = sum((x.repayment_principal for x in pays[loan_id]
                        if month_ends_cover(x.transaction_date, m)), Decimal("0"))
            if paid >= amount:
                want[(loan_id, m)] = "Paid off"
                continue
            left, oldest = paid, term
            for n in range(term):
                if left < due[n]:
                    oldest = n + 1
                    break
                left -= due[n]
            due_date = add_months(row.accounting_date, oldest)
            days = (m - due_date).days if due_date < m else 0
            want[(loan_id, m)] = bucket_of(days)
    got = {(r.loan_id, r.month_end): r.bucket
           for r in sv.month_end_delinquency(t.loan_transactions, t.repayment_transactions)
           .collect()}
    assert got == want


def month_ends_cover(paid_on: dt.date, month_end: dt.date) -> bool:
    """A payment counts at every month end from the end of its own month on."""
    return dt.date(paid_on.year, paid_on.month,
                   calendar.monthrange(paid_on.year, paid_on.month)[1]) <= month_end


def bucket_of(days: int) -> str:
    if days == 0:
        return "Current"
    for edge, name in [(30, "1-30 DPD"), (60, "31-60 DPD"), (90, "61-90 DPD"),
                       (120, "91-120 DPD")]:
        if days <= edge:
            return name
    return "120+ DPD"
