"""Business constants, gathered in one frozen object.

Nothing in the library reads the clock: the as-of date and every threshold come
from a :class:`Policy`, so a rerun with the same policy gives the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Servicing date: installments due strictly before it can be overdue.
    as_of: dt.date = dt.date(2026, 5, 4)
    # Optional last payment date to apply (None applies every payment, as a
    # servicing run normally does); set it to rebuild a past month-end state.
    payment_cutoff: dt.date | None = None
    # Highest allowed annual interest rate (inclusive).
    rate_cap: float = 0.36
    # Days overdue at which a loan is written off.
    charge_off_days: int = 120
    # Penalty interest is this multiple of the loan rate, on a 365-day year.
    penalty_multiplier: Decimal = Decimal("1.5")
    days_per_year: int = 365
    # Quality score = 100 - rejection_weight * rejected - soft_weight * warned.
    rejection_weight: float = 70.0
    soft_weight: float = 10.0
    # Rejection share at or above which a batch is "high" risk.
    high_rejection_tier: float = 0.10
    # Scorecard: predicted bad at or above this probability.
    decision_threshold: float = 0.35
    # Upper edges of risk grades A, B, C (right-closed); D takes the rest.
    grade_edges: tuple = (0.35, 0.45, 0.55)
    grade_labels: tuple = (
        "A – Low Risk", "B – Moderate Risk", "C – Elevated Risk", "D – High Risk",
    )
    test_share: float = 0.2
    seed: int = 42
    # Tolerance of the SQL-style audits (a one-cent gap passes them).
    audit_tolerance: Decimal = Decimal("0.01")
    # Month end of the monthly monitoring job.
    month_end: dt.date = dt.date(2026, 5, 31)
    # Business targets for the quality and reconciliation KPIs.
    targets: dict = field(default_factory=lambda: {
        "quality_score": 95.0,
        "rejection_rate": 0.05,
        "soft_warning_rate": 0.10,
        "ledger_pass_rate": 1.0,
        "schedule_pass_rate": 1.0,
    })


DEFAULT = Policy()
