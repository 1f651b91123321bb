"""Physical-plan guards: the shuffles, pushdowns and top-k choices the jobs are
designed around stay in place."""

from __future__ import annotations

import os
import re

from loanscope.plans import audits, portfolio, servicing
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def test_ledger_reconciliation_is_one_partial_aggregation(spark):
    plan = plan_of(audits.reconcile_ledger(spark, os.path.join(data_root(), "sf0.01")))
    assert exchanges(plan) == 1
    assert "partial_sum" in plan


def test_allocation_shuffles_loans_once(spark):
    plan = plan_of(servicing.allocate_payments(spark, os.path.join(data_root(), "sf0.01")))
    # Loans by loan_id, payments by id (first delivery), payment totals by loan_id.
    assert exchanges(plan) <= 3
    assert "Generate explode(sequence" in plan


def test_filters_and_columns_reach_the_scan(spark):
    base = os.path.join(data_root(), "sf0.01")
    plan = plan_of(audits.audit_charge_off(spark, base))
    assert exchanges(plan) == 0
    assert "EqualTo(loan_status,written_off)" in plan
    scan = plan_of(audits.audit_region(spark, base))
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "customer_id" not in read and "region" in read


def test_top_borrowers_use_a_top_k_not_a_full_sort(spark):
    plan = plan_of(portfolio.customer_concentration(spark, os.path.join(data_root(), "sf0.01")))
    assert "TakeOrderedAndProject" in plan
