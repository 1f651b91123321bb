"""Loan servicing: schedules, payment allocation, arrears, status, charge-offs, sales.

The whole chain is keyed by ``loan_id``.  Loans are shuffled on ``loan_id``
once (to drop exact repeats and set aside loans whose stored rows disagree);
every later step - expanding installments, joining each loan's payment
totals, the per-loan windows and aggregates - reuses that partitioning.

Payment allocation needs no loop.  With ``T`` a loan's total successful
principal (or interest) and ``B`` the amount due on its earlier installments,
``paid = least(due, greatest(T - B, 0))``, which equals oldest-first allocation
whatever the order of the payments.  Schedules are flat, so ``B`` has a closed
form: ``(n - 1)`` times the regular installment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.functions.columns import money
from loanscope.functions.ordering import number_rows
from loanscope.operators import ledger
from loanscope.operators.audit import unique_payments
from loanscope.policy import DEFAULT, Policy

MONEY = schemas.MONEY
SCHEDULE_COLUMNS = [f.name for f in schemas.REPAYMENT_SCHEDULE.fields]
LOAN_COLUMNS = [f.name for f in schemas.LOAN_TRANSACTIONS.fields]


def serviceable_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id whose stored rows are all identical.

    A single aggregation on loan_id keeps the smallest and largest full row;
    when they agree the loan is unambiguous.  Loans with conflicting rows are
    left out of servicing (see :func:`conflicting_loans`).
    """
    row = F.struct(*[F.col(c) for c in LOAN_COLUMNS])
    agg = loans.groupBy("loan_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return agg.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")


def conflicting_loans(loans: DataFrame) -> DataFrame:
    """loan_ids stored with two or more different rows."""
    row = F.struct(*[F.col(c) for c in LOAN_COLUMNS])
    agg = loans.groupBy("loan_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return agg.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select("loan_id")


def expand_schedule(loans: DataFrame) -> DataFrame:
    """Installments 1..term of every loan with flat interest, keeping the loan's
    own columns and its regular installment amounts (``_reg_principal``,
    ``_reg_interest``) for the later steps."""
    amount, term = F.col("disbursement_amount"), F.col("term_months")
    reg_principal = money(amount / term)
    reg_interest = money(amount * F.col("interest_rate") / 12)
    n = F.col("installment_no")
    last = amount - (term - 1) * F.col("_reg_principal")
    return (
        loans.filter(term > 0)
        .withColumn("_reg_principal", reg_principal)
        .withColumn("_reg_interest", reg_interest)
        .withColumn("installment_no", F.explode(F.sequence(F.lit(1), term)))
        .withColumn("due_date", F.add_months("accounting_date", n))
        .withColumn("due_principal",
                    F.when(n == term, last).otherwise(F.col("_reg_principal")).cast(MONEY))
        .withColumn("due_interest", F.col("_reg_interest"))
    )


def _initial_state() -> dict[str, Column]:
    """Paid, overdue and flag columns of an installment before any payment."""
    zero = F.lit(0).cast(MONEY)
    return {
        "loan_overdue_flag": F.lit(False),
        "installment_overdue_flag": F.lit(False),
        "installment_settled_flag": F.lit(False),
        "paid_principal": zero,
        "paid_interest": zero,
        "overdue_days": F.lit(0),
        "overdue_interest_due": zero,
        "overdue_interest_paid": zero,
    }


def build_schedule(loans: DataFrame) -> DataFrame:
    """The repayment schedule before any payment (loans as stored)."""
    expanded = expand_schedule(serviceable_loans(loans))
    initial = _initial_state()
    return expanded.select(*[initial[c].alias(c) if c in initial else F.col(c)
                             for c in SCHEDULE_COLUMNS])


def build_schedule_declining(loans: DataFrame) -> DataFrame:
    """The documented variant: equal principal, interest on the outstanding balance."""
    expanded = expand_schedule(serviceable_loans(loans))
    outstanding = (F.col("disbursement_amount")
                   - (F.col("installment_no") - 1) * F.col("_reg_principal")).cast(MONEY)
    return expanded.select(
        "loan_id", "installment_no", "due_date", "due_principal",
        money(outstanding * F.col("interest_rate") / 12).alias("due_interest"),
        outstanding.alias("outstanding_principal"),
    )


def payment_totals(payments: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Per loan: total successful principal and interest (each payment id once).

    Payment dates are ignored unless ``cutoff`` is given; reversals undo nothing.
    """
    paid = unique_payments(payments).filter(
        (F.col("payment_status") == "successful") & F.col("loan_id").isNotNull())
    if cutoff is not None:
        paid = paid.filter(F.col("transaction_date") <= F.lit(cutoff))
    return paid.groupBy("loan_id").agg(
        F.sum("repayment_principal").alias("_paid_principal_total"),
        F.sum("repayment_interest").alias("_paid_interest_total"),
    )


def allocate(expanded: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply each loan's payment totals oldest installment first, principal and
    interest as separate pools; excess is dropped."""
    zero = F.lit(0).cast("decimal(25,2)")
    before = F.col("installment_no") - 1
    joined = expanded.join(totals, "loan_id", "left")

    def pool(total: str, regular: str, due: str) -> Column:
        left = F.coalesce(F.col(total), zero) - before * F.col(regular)
        return F.least(F.col(due), F.greatest(left, zero)).cast(MONEY)

    out = joined.withColumn(
        "paid_principal", pool("_paid_principal_total", "_reg_principal", "due_principal")
    ).withColumn(
        "paid_interest", pool("_paid_interest_total", "_reg_interest", "due_interest")
    )
    settled = (F.col("paid_principal") >= F.col("due_principal")) & (
        F.col("paid_interest") >= F.col("due_interest"))
    return out.withColumn("installment_settled_flag", settled)


def accrue(allocated: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Mark overdue installments at ``policy.as_of`` with days and penalty interest."""
    as_of = F.lit(policy.as_of)
    unpaid = (F.col("due_principal") - F.col("paid_principal")).cast(MONEY)
    overdue = (~F.col("installment_settled_flag")) & (F.col("due_date") < as_of) & (unpaid > 0)
    days = F.datediff(as_of, F.col("due_date"))
    penalty = money(unpaid * F.col("interest_rate") * F.lit(policy.penalty_multiplier)
                    * days / policy.days_per_year)
    return (
        allocated.withColumn("installment_overdue_flag", overdue)
        .withColumn("overdue_days", F.when(overdue, days).otherwise(0))
        .withColumn("overdue_interest_due",
                    F.when(overdue, penalty).otherwise(F.lit(0).cast(MONEY)))
        .withColumn("overdue_interest_paid", F.lit(0).cast(MONEY))
    )


def flag_loans(accrued: DataFrame) -> DataFrame:
    """Set loan_overdue_flag on every installment of a loan with any overdue one.

    The window is per loan (at most ``term`` rows) on data already partitioned
    by loan_id, so it adds a sort but no shuffle.
    """
    per_loan = Window.partitionBy("loan_id")
    return accrued.withColumn("loan_overdue_flag",
                              F.max("installment_overdue_flag").over(per_loan))


def serviced_schedule(loans: DataFrame, payments: DataFrame,
                      policy: Policy = DEFAULT) -> DataFrame:
    """Schedule with allocation, arrears and loan flags, plus the loan columns."""
    expanded = expand_schedule(serviceable_loans(loans))
    totals = payment_totals(payments, policy.payment_cutoff)
    return flag_loans(accrue(allocate(expanded, totals), policy))


def schedule_table(serviced: DataFrame) -> DataFrame:
    """The serviced schedule in the declared repayment_schedule layout."""
    return serviced.select(*SCHEDULE_COLUMNS)


def loan_outcomes(serviced: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per loan: lifecycle status, max overdue days and charge-off figures.

    First match wins: all settled -> closed; max overdue days at least the
    charge-off threshold -> written_off; any overdue days -> defaulted; else
    active.  A written-off loan's charge-off amount is its unpaid principal over
    all installments (future ones included) plus accrued penalty interest, and
    its date is the earliest due date past the threshold plus the threshold.
    """
    days = F.col("overdue_days")
    agg = serviced.groupBy("loan_id").agg(
        F.coalesce(F.bool_and("installment_settled_flag"), F.lit(True)).alias("_settled"),
        F.max(days).alias("max_overdue_days"),
        F.sum(F.greatest(F.col("due_principal") - F.col("paid_principal"),
                         F.lit(0).cast(MONEY))).alias("_unpaid"),
        F.sum("overdue_interest_due").alias("_penalty"),
        F.min(F.when(days >= policy.charge_off_days, F.col("due_date"))).alias("_first_severe"),
    )
    status = (
        F.when(F.col("_settled"), "closed")
        .when(F.col("max_overdue_days") >= policy.charge_off_days, "written_off")
        .when(F.col("max_overdue_days") > 0, "defaulted")
        .otherwise("active")
    )
    written_off = status == "written_off"
    return agg.select(
        "loan_id", status.alias("loan_status"), F.col("max_overdue_days").cast("int"),
        F.when(written_off, F.date_add("_first_severe", policy.charge_off_days))
        .alias("charge_off_date"),
        F.when(written_off, (F.col("_unpaid") + F.col("_penalty")).cast("decimal(25,2)"))
        .alias("charge_off_amount"),
    )


def loan_status(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("loan_id", "loan_status", "max_overdue_days")


def charge_offs(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("loan_status") == "written_off").select(
        "loan_id", "charge_off_date", "charge_off_amount")


def updated_loans(loans: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The serviced loan book: stored columns with derived status and charge-off.

    A loan without a schedule keeps its stored status and charge-off columns.
    """
    book = serviceable_loans(loans)
    joined = book.join(outcomes.withColumnsRenamed({
        "loan_status": "_status", "charge_off_date": "_co_date",
        "charge_off_amount": "_co_amount"}), "loan_id", "left")
    has = F.col("_status").isNotNull()
    return joined.select(
        *[c for c in LOAN_COLUMNS if c not in ("loan_status", "charge_off_date",
                                                "charge_off_amount")],
        F.when(has, F.col("_status")).otherwise(F.col("loan_status")).alias("loan_status"),
        F.when(has, F.col("_co_date")).otherwise(F.col("charge_off_date"))
        .alias("charge_off_date"),
        F.when(has, F.col("_co_amount").cast(MONEY)).otherwise(F.col("charge_off_amount"))
        .alias("charge_off_amount"),
    ).select(*LOAN_COLUMNS)


def sale_candidates(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Loans of the serviced book whose status was derived from a schedule."""
    return book.join(outcomes.select("loan_id"), "loan_id", "left_semi")


def single_terms(terms: DataFrame) -> DataFrame:
    """Sale terms of loans with exactly one terms row."""
    row = F.struct("discount_rate", "lag_days", "counterparty")
    agg = terms.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n"), F.first(row).alias("t"))
    return agg.filter(F.col("_n") == 1).select("loan_id", "t.*")


def price_transfers(book: DataFrame, terms: DataFrame) -> DataFrame:
    """Price sales from agreed terms.

    ``book`` holds loan_id, loan_status, disbursement_amount, accounting_date,
    charge_off_date and charge_off_amount.  Written-off loans are sold as NPL
    at their charge-off amount (or the disbursed amount when that is 0 or
    missing), dated from the charge-off and skipped without one; defaulted
    loans are sold as ABS at the disbursed amount, dated from origination.
    Transfer ids number the sales in loan_id order without a single-task sort.
    """
    joined = book.join(single_terms(terms), "loan_id")
    npl = F.col("loan_status") == "written_off"
    abs_ = F.col("loan_status") == "defaulted"
    co_amount = F.col("charge_off_amount")
    face = F.when(npl, F.when(co_amount.isNull() | (co_amount == 0), F.col("disbursement_amount"))
                  .otherwise(co_amount)).otherwise(F.col("disbursement_amount")).cast(MONEY)
    date = F.when(npl, F.date_add("charge_off_date", F.col("lag_days"))) \
        .otherwise(F.date_add("accounting_date", F.col("lag_days")))
    sales = joined.filter(abs_ | (npl & F.col("charge_off_date").isNotNull())).select(
        "loan_id", date.alias("transfer_date"),
        F.when(npl, "NPL").otherwise("ABS").alias("transfer_type"),
        face.alias("face_value"),
        money(face * (F.lit(1) - F.col("discount_rate"))).alias("transfer_price"),
        "discount_rate", "counterparty",
    )
    numbered = number_rows(sales, ["loan_id"], "_n")
    return numbered.select(
        F.format_string("TRF%06d", F.col("_n")).alias("transfer_id"),
        "loan_id", "transfer_date", "transfer_type", "face_value", "transfer_price",
        "discount_rate", "counterparty",
    )


def outstanding_by_vintage_region(serviced: DataFrame) -> DataFrame:
    """Outstanding and overdue principal of the serviced book by origination
    month and region (a missing region is its own group)."""
    unpaid = F.col("due_principal") - F.col("paid_principal")
    return serviced.groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("vintage"), "region",
    ).agg(
        F.count_distinct("loan_id").alias("loan_count"),
        F.sum("due_principal").alias("scheduled_principal"),
        F.sum(unpaid).cast("decimal(26,2)").alias("outstanding_principal"),
        F.coalesce(F.sum(F.when(F.col("installment_overdue_flag"), unpaid)),
                   F.lit(0)).cast("decimal(26,2)").alias("overdue_principal"),
    ).orderBy("vintage", "region")


def vintage_loss_curve(book: DataFrame, outcomes: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Static-pool loss curves: for each origination month, the cumulative share
    of disbursed capital charged off by each month on book up to the as-of date.

    ``book`` holds loan_id, transaction_date and disbursement_amount (one row per
    loan); ``outcomes`` comes from :func:`loan_outcomes`.  Each vintage is
    expanded over its own months on book with a generator, and the running sum
    is a window per vintage over at most that many rows.
    """
    month = F.trunc("transaction_date", "month")
    written = outcomes.filter(F.col("loan_status") == "written_off").select(
        "loan_id", "charge_off_date", "charge_off_amount")
    loans = book.select("loan_id", month.alias("_vintage"), "disbursement_amount") \
        .join(written, "loan_id", "left")
    mob = F.months_between(F.trunc("charge_off_date", "month"), F.col("_vintage")).cast("int")
    pools = loans.groupBy("_vintage").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("disbursement_amount").alias("disbursed"))
    losses = loans.filter(F.col("charge_off_date").isNotNull()).groupBy(
        "_vintage", mob.alias("months_on_book")).agg(
        F.sum("charge_off_amount").alias("_lost"))
    horizon = F.months_between(F.trunc(F.lit(policy.as_of), "month"), F.col("_vintage")).cast("int")
    grid = pools.select("*", F.explode(F.sequence(F.lit(0), F.greatest(horizon, F.lit(0))))
                        .alias("months_on_book"))
    per_vintage = Window.partitionBy("_vintage").orderBy("months_on_book") \
        .rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(losses, ["_vintage", "months_on_book"], "left").withColumn(
        "charged_off", F.coalesce(F.sum("_lost").over(per_vintage),
                                  F.lit(0)).cast("decimal(25,2)"))
    return curve.select(
        F.date_format("_vintage", "yyyy-MM").alias("vintage"),
        F.col("months_on_book").cast("int"), "loan_count", "disbursed", "charged_off",
        F.try_divide(F.col("charged_off").cast("double"), F.col("disbursed").cast("double"))
        .alias("cumulative_loss_rate"),
    ).orderBy("vintage", "months_on_book")


# Equivalent SQL (DuckDB dialect) of the servicing chain as of 2026-05-04, over
# ``loan_transactions``, ``repayment_transactions`` and ``transfer_terms``.
# Money is carried in integer cents and rounded half-even by integer
# arithmetic, so the statements are exact.
def _sql_half_even(num: str, den: str) -> str:
    """Half-even rounding of num / den for a positive integer ``den``."""
    a = f"abs({num})"
    q, r = f"({a} // ({den}))", f"({a} % ({den}))"
    bump = f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign({num}) * ({q} + {bump}))"


def _sql_money(cents: str) -> str:
    return f"(CAST({cents} AS DECIMAL(18, 0)) * 0.01)"


SERVICING_SQL_CTES = f"""
WITH loans AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_transactions)
  QUALIFY count(*) OVER (PARTITION BY loan_id) = 1
),
terms AS (
  SELECT loan_id, term_months AS term, interest_rate, accounting_date, transaction_date,
         disbursement_amount, region,
         CAST(disbursement_amount * 100 AS BIGINT) AS amt,
         CAST(interest_rate * 10000 AS BIGINT) AS bp
  FROM loans WHERE term_months > 0
),
regular AS (
  SELECT *, {_sql_half_even('amt', 'term')} AS p, {_sql_half_even('amt * bp', '120000')} AS i
  FROM terms
),
schedule AS (
  SELECT r.*, n AS installment_no,
         CAST(accounting_date + to_months(n) AS DATE) AS due_date,
         CASE WHEN n = term THEN amt - (term - 1) * p ELSE p END AS due_p
  FROM regular r, unnest(range(1, term + 1)) AS u(n)
),
paid AS (
  SELECT loan_id, CAST(sum(repayment_principal) * 100 AS BIGINT) AS tp,
         CAST(sum(repayment_interest) * 100 AS BIGINT) AS ti
  FROM (SELECT DISTINCT ON (repayment_transaction_id) * FROM repayment_transactions
        ORDER BY repayment_transaction_id, ingested_at)
  WHERE payment_status = 'successful' AND loan_id IS NOT NULL GROUP BY loan_id
),
allocated AS (
  SELECT s.*,
         least(due_p, greatest(coalesce(tp, 0) - (installment_no - 1) * p, 0)) AS paid_p,
         least(i, greatest(coalesce(ti, 0) - (installment_no - 1) * i, 0)) AS paid_i
  FROM schedule s LEFT JOIN paid USING (loan_id)
),
accrued AS (
  SELECT *, paid_p >= due_p AND paid_i >= i AS settled,
         NOT (paid_p >= due_p AND paid_i >= i) AND due_date < DATE '2026-05-04'
           AND due_p - paid_p > 0 AS overdue
  FROM allocated
),
aged AS (
  SELECT *, CASE WHEN overdue THEN DATE '2026-05-04' - due_date ELSE 0 END AS days,
         CASE WHEN overdue THEN {_sql_half_even('(due_p - paid_p) * bp * 15 * (DATE ' + "'2026-05-04'" + ' - due_date)', '36500000')}
              ELSE 0 END AS penalty,
         bool_or(overdue) OVER (PARTITION BY loan_id) AS loan_overdue
  FROM accrued
),
outcomes AS (
  SELECT loan_id,
         CASE WHEN bool_and(settled) THEN 'closed'
              WHEN max(days) >= 120 THEN 'written_off'
              WHEN max(days) > 0 THEN 'defaulted' ELSE 'active' END AS loan_status,
         max(days) AS max_overdue_days,
         min(due_date) FILTER (WHERE days >= 120) + 120 AS co_date,
         sum(greatest(due_p - paid_p, 0)) + sum(penalty) AS co_cents
  FROM aged GROUP BY loan_id
)
"""

BUILD_SCHEDULE_SQL = SERVICING_SQL_CTES + f"""
SELECT loan_id, installment_no, due_date, false AS loan_overdue_flag,
       false AS installment_overdue_flag, false AS installment_settled_flag,
       {_sql_money('due_p')} AS due_principal, 0.00 AS paid_principal,
       {_sql_money('i')} AS due_interest, 0.00 AS paid_interest, 0 AS overdue_days,
       0.00 AS overdue_interest_due, 0.00 AS overdue_interest_paid
FROM schedule
"""

BUILD_SCHEDULE_DECLINING_SQL = SERVICING_SQL_CTES + f"""
SELECT loan_id, installment_no, due_date, {_sql_money('due_p')} AS due_principal,
       {_sql_money(_sql_half_even('(amt - (installment_no - 1) * p) * bp', '120000'))}
         AS due_interest,
       {_sql_money('amt - (installment_no - 1) * p')} AS outstanding_principal
FROM schedule
"""

ALLOCATE_PAYMENTS_SQL = SERVICING_SQL_CTES + f"""
SELECT loan_id, installment_no, due_date, {_sql_money('due_p')} AS due_principal,
       {_sql_money('paid_p')} AS paid_principal, {_sql_money('i')} AS due_interest,
       {_sql_money('paid_i')} AS paid_interest, paid_p >= due_p AND paid_i >= i
         AS installment_settled_flag
FROM allocated
"""

ACCRUE_OVERDUE_SQL = SERVICING_SQL_CTES + f"""
SELECT loan_id, installment_no, due_date, settled AS installment_settled_flag,
       overdue AS installment_overdue_flag, days AS overdue_days,
       {_sql_money('penalty')} AS overdue_interest_due
FROM aged
"""

FLAG_OVERDUE_LOANS_SQL = SERVICING_SQL_CTES + """
SELECT loan_id, installment_no, overdue AS installment_overdue_flag,
       loan_overdue AS loan_overdue_flag
FROM aged
"""

LOAN_STATUS_SQL = SERVICING_SQL_CTES + """
SELECT loan_id, loan_status, max_overdue_days FROM outcomes
"""

CHARGE_OFFS_SQL = SERVICING_SQL_CTES + f"""
SELECT loan_id, co_date AS charge_off_date, {_sql_money('co_cents')} AS charge_off_amount
FROM outcomes WHERE loan_status = 'written_off'
"""

_PRICED_SQL_CTES = f"""
, single AS (SELECT * FROM transfer_terms QUALIFY count(*) OVER (PARTITION BY loan_id) = 1),
sales AS (
  SELECT o.loan_id, o.loan_status, s.lag_days, s.counterparty, s.discount_rate,
         CAST(s.discount_rate * 10000 AS BIGINT) AS dbp,
         CASE WHEN o.loan_status = 'written_off'
              THEN CASE WHEN coalesce(o.co_cents, 0) = 0 THEN t.amt ELSE o.co_cents END
              ELSE t.amt END AS face,
         CASE WHEN o.loan_status = 'written_off' THEN o.co_date + s.lag_days
              ELSE t.accounting_date + s.lag_days END AS transfer_date
  FROM outcomes o JOIN single s USING (loan_id) JOIN terms t USING (loan_id)
  WHERE o.loan_status = 'defaulted'
     OR (o.loan_status = 'written_off' AND o.co_date IS NOT NULL)
),
priced AS (
  SELECT printf('TRF%06d', row_number() OVER (ORDER BY loan_id)) AS transfer_id, loan_id,
         transfer_date, CASE WHEN loan_status = 'written_off' THEN 'NPL' ELSE 'ABS' END
           AS transfer_type,
         {_sql_money('face')} AS face_value,
         {_sql_money(_sql_half_even('face * (10000 - dbp)', '10000'))} AS transfer_price,
         discount_rate, counterparty
  FROM sales
)
"""

PRICE_TRANSFERS_SQL = SERVICING_SQL_CTES + _PRICED_SQL_CTES + """
SELECT * FROM priced
"""


def _servicing_legs_sql() -> dict[str, str]:
    inst = "printf('%02d', installment_no)"
    interest = ledger.sql_legs(
        f"(SELECT *, 'ACCRUAL_' || loan_id || '_' || {inst} AS txn, {_sql_money('i')} AS amount "
        "FROM schedule)", "txn", "interest_accrual", ("due_date", "due_date"),
        [("DR", "1320", "amount", "0.00"), ("CR", "4610", "0.00", "amount")])
    overdue = ledger.sql_legs(
        f"(SELECT *, 'OD_ACCRUAL_' || loan_id || '_' || {inst} AS txn, "
        f"{_sql_money('penalty')} AS amount FROM aged WHERE penalty > 0)", "txn",
        "overdue_interest_accrual", ("due_date", "due_date"),
        [("DR", "1321", "amount", "0.00"), ("CR", "4611", "0.00", "amount")])
    charge = ledger.sql_legs(
        f"(SELECT loan_id, co_date, 'CHARGEOFF_' || loan_id AS txn, {_sql_money('co_cents')} "
        "AS amount FROM outcomes WHERE loan_status = 'written_off')", "txn", "charge_off",
        ("co_date", "co_date"), [("DR", "7111", "amount", "0.00"), ("CR", "1301", "0.00", "amount")])
    return {"post_interest": SERVICING_SQL_CTES + interest,
            "post_overdue_interest": SERVICING_SQL_CTES + overdue,
            "post_charge_offs": SERVICING_SQL_CTES + charge}


POST_INTEREST_SQL = _servicing_legs_sql()["post_interest"]
POST_OVERDUE_INTEREST_SQL = _servicing_legs_sql()["post_overdue_interest"]
POST_CHARGE_OFFS_SQL = _servicing_legs_sql()["post_charge_offs"]

SERVICE_PORTFOLIO_SQL = SERVICING_SQL_CTES + f"""
SELECT l.loan_id, l.disbursement_id, l.customer_id, l.source_system, l.transaction_date,
       l.accounting_date, l.disbursement_amount, l.interest_rate, l.term_months,
       coalesce(o.loan_status, l.loan_status) AS loan_status, l.region,
       CASE WHEN o.loan_id IS NULL THEN l.charge_off_date ELSE o.co_date END AS charge_off_date,
       CASE WHEN o.loan_id IS NULL THEN l.charge_off_amount
            WHEN o.loan_status = 'written_off' THEN {_sql_money('o.co_cents')} END
         AS charge_off_amount
FROM loans l LEFT JOIN outcomes o USING (loan_id)
"""



def _journal_sql() -> str:
    legs = _servicing_legs_sql()
    parts = [legs[k][len(SERVICING_SQL_CTES):] for k in
             ["post_interest", "post_overdue_interest", "post_charge_offs"]]
    parts.append(ledger.sql_legs(
        "loans", "disbursement_id", "disbursement", ("transaction_date", "accounting_date"),
        [("DR", "1301", "disbursement_amount", "0.00"),
         ("CR", "1002", "0.00", "disbursement_amount")]))
    parts.append(ledger.POST_REPAYMENTS_SQL)
    transfers = [
        ("DR_BANK", "1002", "transfer_price", "0.00", "true"),
        ("CR_LOAN", "1301", "0.00", "face_value", "true"),
        ("DR_LOSS", "7120", "face_value - transfer_price", "0.00", "transfer_price < face_value"),
        ("CR_GAIN", "6013", "0.00", "transfer_price - face_value", "transfer_price > face_value"),
    ]
    for name, account, debit, credit, where in transfers:
        parts.append(ledger.sql_legs("priced", "transfer_id", "loan_transfer",
                                      ("transfer_date", "transfer_date"),
                                      [(name, account, debit, credit)], where))
    union = "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)
    return SERVICING_SQL_CTES + _PRICED_SQL_CTES + f"""
SELECT entry_id, transaction_id, loan_id, transaction_type, transaction_date, accounting_date,
       account_code, account_name, CAST(debit_amount AS DECIMAL(25, 2)) AS debit_amount,
       CAST(credit_amount AS DECIMAL(25, 2)) AS credit_amount,
       CAST(signed_amount AS DECIMAL(25, 2)) AS signed_amount
FROM ({union})
"""


JOURNAL_SQL = _journal_sql()


OUTSTANDING_BY_VINTAGE_REGION_SQL = SERVICING_SQL_CTES + f"""
SELECT strftime(transaction_date, '%Y-%m') AS vintage, region,
       count(DISTINCT loan_id) AS loan_count, {_sql_money('sum(due_p)')} AS scheduled_principal,
       {_sql_money('sum(due_p - paid_p)')} AS outstanding_principal,
       {_sql_money('coalesce(sum(due_p - paid_p) FILTER (WHERE overdue), 0)')}
         AS overdue_principal
FROM aged GROUP BY ALL ORDER BY vintage, region
"""

VINTAGE_LOSS_CURVE_SQL = SERVICING_SQL_CTES + f"""
, book AS (SELECT loan_id, date_trunc('month', transaction_date) AS v, disbursement_amount
           FROM loans),
pools AS (SELECT v, count(*) AS loan_count, sum(disbursement_amount) AS disbursed
          FROM book GROUP BY v),
lost AS (SELECT b.v, date_diff('month', b.v, date_trunc('month', o.co_date)) AS mob,
                sum(o.co_cents) AS cents
         FROM book b JOIN outcomes o USING (loan_id) WHERE o.loan_status = 'written_off'
         GROUP BY ALL),
grid AS (SELECT p.*, m FROM pools p,
         unnest(range(0, greatest(date_diff('month', v, DATE '2026-05-01'), 0) + 1)) AS u(m)),
curve AS (
  SELECT grid.*, coalesce(sum(lost.cents) OVER (PARTITION BY grid.v ORDER BY m
                                                ROWS UNBOUNDED PRECEDING), 0) AS cum
  FROM grid LEFT JOIN lost ON lost.v = grid.v AND lost.mob = grid.m
)
SELECT strftime(v, '%Y-%m') AS vintage, CAST(m AS INTEGER) AS months_on_book, loan_count,
       disbursed, {_sql_money('cum')} AS charged_off,
       {_sql_money('cum')}::DOUBLE / disbursed::DOUBLE AS cumulative_loss_rate
FROM curve ORDER BY vintage, months_on_book
"""


ROLL_BUCKETS = ["Current", "1-30 DPD", "31-60 DPD", "61-90 DPD", "91-120 DPD", "120+ DPD",
                "Paid off"]


def month_end_delinquency(loans: DataFrame, payments: DataFrame,
                          policy: Policy = DEFAULT) -> DataFrame:
    """Each loan's days past due at every month end from its first month to the
    last month end before the as-of date, with the payments made by then.

    Allocation is oldest first and all regular installments are equal, so the
    oldest installment still owing principal is ``floor(P / p) + 1`` for
    principal repaid ``P`` and regular installment ``p``; its age is the
    loan's days past due.  No installment rows are generated: the grid is one
    row per loan and month end, and the principal repaid by each month end is
    a running sum over the loan's payments and grid rows together (one
    shuffle on loan_id, no join between them).
    """
    book = serviceable_loans(loans).filter(
        (F.col("term_months") > 0) & (F.col("disbursement_amount") > 0)
    ).withColumn("_p", money(F.col("disbursement_amount") / F.col("term_months")))
    last = F.last_day(F.add_months(F.lit(policy.as_of), -1))
    grid = book.filter(F.last_day("accounting_date") <= last).select(
        "loan_id", "accounting_date", "disbursement_amount", "term_months", "_p",
        F.explode(F.sequence(F.trunc("accounting_date", "month"), F.trunc(last, "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    ).select(
        "loan_id", F.last_day("_month").alias("month_end"), "accounting_date",
        "disbursement_amount", "term_months", "_p",
        F.lit(None).cast("decimal(15,2)").alias("_paid"), F.lit(True).alias("_grid"),
    )
    paid = (
        unique_payments(payments)
        .filter((F.col("payment_status") == "successful") & F.col("loan_id").isNotNull())
        .select("loan_id", F.last_day("transaction_date").alias("month_end"),
                F.lit(None).cast("date").alias("accounting_date"),
                F.lit(None).cast(MONEY).alias("disbursement_amount"),
                F.lit(None).cast("int").alias("term_months"),
                F.lit(None).cast(MONEY).alias("_p"),
                F.col("repayment_principal").alias("_paid"), F.lit(False).alias("_grid"))
    )
    # Payments of a month sort before that month's grid row, so they count at it.
    to_date = Window.partitionBy("loan_id").orderBy("month_end", "_grid").rowsBetween(
        Window.unboundedPreceding, 0)
    state = grid.unionByName(paid).withColumn(
        "principal_paid", F.coalesce(F.sum("_paid").over(to_date), F.lit(0))
    ).filter("_grid")
    # A regular installment rounded to zero leaves all principal on the last one.
    oldest = F.least(F.coalesce(F.floor(F.try_divide(F.col("principal_paid"), F.col("_p"))) + 1,
                                F.col("term_months")), F.col("term_months"))
    due = F.add_months("accounting_date", oldest.cast("int"))
    paid_off = F.col("principal_paid") >= F.col("disbursement_amount")
    dpd = F.when(paid_off, F.lit(None)).when(due < F.col("month_end"),
                                              F.datediff("month_end", due)).otherwise(0)
    bucket = (F.when(paid_off, "Paid off").when(F.col("dpd") == 0, "Current")
              .when(F.col("dpd") <= 30, "1-30 DPD").when(F.col("dpd") <= 60, "31-60 DPD")
              .when(F.col("dpd") <= 90, "61-90 DPD").when(F.col("dpd") <= 120, "91-120 DPD")
              .otherwise("120+ DPD"))
    return state.withColumn("dpd", dpd.cast("int")).withColumn("bucket", bucket).select(
        "loan_id", "month_end", F.col("principal_paid").cast("decimal(25,2)")
        .alias("principal_paid"), "dpd", "bucket")


def delinquency_roll_rates(states: DataFrame) -> DataFrame:
    """Loans moving between delinquency buckets from one month end to the next.

    The previous month's bucket comes from a window per loan (one row per
    month on book), so no loan's history is gathered beyond its own rows.
    """
    prev = Window.partitionBy("loan_id").orderBy("month_end")
    moves = states.withColumn("from_bucket", F.lag("bucket").over(prev)).filter(
        F.col("from_bucket").isNotNull())
    counts = moves.groupBy(F.date_format("month_end", "yyyy-MM").alias("month"),
                           "from_bucket", F.col("bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("loan_count"))
    totals = Window.partitionBy("month", "from_bucket")
    # The counts have at most months x buckets x buckets rows.
    return counts.withColumn(
        "roll_rate", F.col("loan_count") / F.sum("loan_count").over(totals)
    ).orderBy("month", "from_bucket", "to_bucket")


DELINQUENCY_ROLL_RATES_SQL = SERVICING_SQL_CTES + f"""
, book AS (SELECT * FROM regular WHERE amt > 0),
grid AS (
  SELECT b.loan_id, b.accounting_date, b.amt, b.term, b.p, last_day(CAST(g.m AS DATE)) AS month_end
  FROM book b, unnest(generate_series(CAST(date_trunc('month', b.accounting_date) AS TIMESTAMP),
       CAST(date_trunc('month', DATE '2026-04-30') AS TIMESTAMP), INTERVAL 1 MONTH)) AS g(m)
  WHERE last_day(b.accounting_date) <= DATE '2026-04-30'
),
paid_by_month AS (
  SELECT loan_id, last_day(transaction_date) AS month_end,
         CAST(repayment_principal * 100 AS BIGINT) AS c
  FROM (SELECT DISTINCT ON (repayment_transaction_id) * FROM repayment_transactions
        ORDER BY repayment_transaction_id, ingested_at)
  WHERE payment_status = 'successful' AND loan_id IS NOT NULL
),
state AS (
  SELECT g.*, (SELECT coalesce(sum(c), 0) FROM paid_by_month q
               WHERE q.loan_id = g.loan_id AND q.month_end <= g.month_end) AS pp
  FROM grid g
),
aged_state AS (
  SELECT *, CAST(accounting_date + to_months(CAST(least(
              CASE WHEN p > 0 THEN pp // p + 1 ELSE term END, term) AS INTEGER)) AS DATE) AS due
  FROM state
),
buckets AS (
  SELECT loan_id, month_end,
         CASE WHEN pp >= amt THEN 'Paid off'
              WHEN due >= month_end THEN 'Current'
              WHEN month_end - due <= 30 THEN '1-30 DPD'
              WHEN month_end - due <= 60 THEN '31-60 DPD'
              WHEN month_end - due <= 90 THEN '61-90 DPD'
              WHEN month_end - due <= 120 THEN '91-120 DPD'
              ELSE '120+ DPD' END AS bucket
  FROM aged_state
),
moves AS (
  SELECT month_end, lag(bucket) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_bucket,
         bucket AS to_bucket
  FROM buckets
),
counts AS (
  SELECT strftime(month_end, '%Y-%m') AS month, from_bucket, to_bucket, count(*) AS loan_count
  FROM moves WHERE from_bucket IS NOT NULL GROUP BY ALL
)
SELECT month, from_bucket, to_bucket, loan_count,
       loan_count / sum(loan_count) OVER (PARTITION BY month, from_bucket) AS roll_rate
FROM counts ORDER BY month, from_bucket, to_bucket
"""
