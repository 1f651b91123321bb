"""Boundary cases where the SQL-style audits and the exact checks differ on purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from loanscope import schemas
from loanscope.operators import servicing as sv

# All rows below are made up for the tests.
DAY = dt.date(2025, 1, 1)


def test_payment_cutoff_is_optional(spark):
    pays = spark.createDataFrame([
        ("P1", "L1", DAY, DAY, D("15"), D("10"), D("5"), D("0"), "successful",
         dt.datetime(2025, 1, 2)),
        ("P2", "L1", dt.date(2025, 3, 1), dt.date(2025, 3, 1), D("15"), D("10"), D("5"), D("0"),
         "successful", dt.datetime(2025, 3, 2)),
        ("P3", "L1", DAY, DAY, D("15"), D("10"), D("5"), D("0"), "reversed",
         dt.datetime(2025, 1, 3)),
    ], schemas.REPAYMENT_FEED)
    everything = sv.payment_totals(pays).collect()[0]
    early = sv.payment_totals(pays, cutoff=dt.date(2025, 2, 1)).collect()[0]
    assert everything._paid_principal_total == D("20") and early._paid_principal_total == D("10")
