"""Validation gate: the ten planted defects of a 100-row batch, rule edges and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.functions.columns import utc_date
from loanscope.operators import gate, monitoring
from loanscope.plans import gate as plans
from loanscope.sources.tables import Tables
from tests.conftest import data_root


def valid_row(i: int) -> dict:
    """A made-up, valid landed loan record for the tests."""
    day = 1 + i % 9
    return {
        "batch_id": 1, "row_index": i, "loan_id": f"LN_NEW{i + 1:06d}",
        "disbursement_id": f"DISB202605{day:02d}{i + 1:06d}", "customer_id": f"CUST{i % 80:06d}",
        "source_system": "internal_core" if i % 2 else "partner_platform",
        "transaction_date": f"2026-05-{day:02d}", "accounting_date": f"2026-05-{day:02d}",
        "disbursement_amount": str(5000 + 250 * (i % 40)), "interest_rate": "0.1850",
        "term_months": "12", "loan_status": "active", "region": ["CA", "NY", "TX", "FL", "WA"][i % 5],
        "ingested_at": dt.datetime(2026, 5, 10, 9, 0),
    }


HISTORY_ID = "DISB20250101000001"


def golden_batch() -> list[dict]:
    rows = [valid_row(i) for i in range(100)]
    rows[0]["loan_id"] = None
    rows[1]["disbursement_id"] = None
    rows[2]["disbursement_id"] = rows[3]["disbursement_id"]
    rows[4]["disbursement_id"] = HISTORY_ID
    rows[5]["disbursement_amount"] = "-10000"
    rows[6]["interest_rate"] = "0.55"
    rows[7]["accounting_date"] = None
    rows[8]["source_system"] = None
    rows[9]["disbursement_id"] = "BAD_ID_000009"
    rows[10]["region"] = None
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.INCOMING_LOANS)


def history(spark, ids=(HISTORY_ID,)):
    return spark.createDataFrame([(i,) for i in ids], "disbursement_id string")


def test_golden_batch(spark):
    lab = gate.label(frame(spark, golden_batch()), history(spark))
    metrics = monitoring.quality_metrics(lab).collect()[0].asDict()
    assert metrics == {
        "batch_id": 1, "total_records": 100, "accepted_records": 90, "rejected_records": 10,
        "acceptance_rate": 0.9, "rejection_rate": 0.1, "strong_error_count": 10,
        "soft_warning_count": 1, "soft_warning_rate": 0.01, "overall_quality_score": 92.9,
    }
    log = {(r.row_index, r.field, r.error_code) for r in gate.error_log(lab).collect()}
    assert log == {
        (0, "loan_id", "MISSING_REQUIRED_FIELD"),
        (1, "disbursement_id", "MISSING_REQUIRED_FIELD"),
        (2, "disbursement_id", "DUPLICATE_IN_BATCH"),
        (3, "disbursement_id", "DUPLICATE_IN_BATCH"),
        (4, "disbursement_id", "DUPLICATE_WITH_HISTORY"),
        (5, "disbursement_amount", "INVALID_AMOUNT"),
        (6, "interest_rate", "INVALID_INTEREST_RATE"),
        (7, "accounting_date", "MISSING_REQUIRED_FIELD"),
        (8, "source_system", "MISSING_REQUIRED_FIELD"),
        (9, "disbursement_id", "INVALID_DISBURSEMENT_ID_FORMAT"),
        (10, "region", "MISSING_OPTIONAL_FIELD"),
    }
    summary = monitoring.issue_summary(gate.error_log(lab)).collect()
    top3 = [(r.field, r.error_code) for r in summary[:3]]
    assert top3 == [("disbursement_id", "DUPLICATE_IN_BATCH"), ("region", "MISSING_OPTIONAL_FIELD"),
                    ("accounting_date", "MISSING_REQUIRED_FIELD")]
    acc = gate.accepted(lab).filter(F.col("row_index") == 10).collect()[0]
    assert acc.validation_status == "accepted" and acc.has_soft_warning is True
    assessment = monitoring.quality_assessment(lab).collect()[0]
    assert assessment.rejection_tier == "high" and assessment.has_soft_warnings


def errors_for(spark, **changes) -> set[str]:
    row = valid_row(0)
    row.update(changes)
    lab = gate.label(frame(spark, [row]), history(spark, []))
    return {r.error_code + ":" + r.field for r in gate.error_log(lab).collect()}


@pytest.mark.parametrize("amount,expected", [
    (" ", {"MISSING_REQUIRED_FIELD:disbursement_amount", "INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("", {"MISSING_REQUIRED_FIELD:disbursement_amount", "INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("\t", {"MISSING_REQUIRED_FIELD:disbursement_amount", "INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("NA", {"MISSING_REQUIRED_FIELD:disbursement_amount"}),
    ("12,500", {"INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("$8000", {"INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("inf", {"INVALID_AMOUNT_TYPE:disbursement_amount"}),
    ("abc", {"INVALID_AMOUNT_TYPE:disbursement_amount"}),
    (" 9000 ", set()),
    ("1e4", set()),
    ("0", {"INVALID_AMOUNT:disbursement_amount"}),
    ("-5", {"INVALID_AMOUNT:disbursement_amount"}),
])
def test_amount_rules(spark, amount, expected):
    assert errors_for(spark, disbursement_amount=amount) == expected


@pytest.mark.parametrize("rate,expected", [
    ("0", {"INVALID_INTEREST_RATE:interest_rate"}),
    ("0.36", set()),
    ("0.36004", {"INVALID_INTEREST_RATE:interest_rate"}),
    ("15.5", {"INVALID_INTEREST_RATE:interest_rate"}),
    ("15%", {"INVALID_INTEREST_RATE_TYPE:interest_rate"}),
    ("0,18", {"INVALID_INTEREST_RATE_TYPE:interest_rate"}),
])
def test_rate_rules(spark, rate, expected):
    assert errors_for(spark, interest_rate=rate) == expected


@pytest.mark.parametrize("ident,expected", [
    ("DISB99999999000001", set()),
    ("DISB20260501000001\n", {"INVALID_DISBURSEMENT_ID_FORMAT:disbursement_id"}),
    ("DISB20260501000001 ", {"INVALID_DISBURSEMENT_ID_FORMAT:disbursement_id"}),
    ("disb20260501000001", {"INVALID_DISBURSEMENT_ID_FORMAT:disbursement_id"}),
    ("DISB-", {"INVALID_DISBURSEMENT_ID_FORMAT:disbursement_id"}),
    ("null", {"MISSING_REQUIRED_FIELD:disbursement_id"}),
])
def test_id_rules(spark, ident, expected):
    assert errors_for(spark, disbursement_id=ident) == expected


def test_null_ids_are_not_batch_duplicates(spark):
    rows = [valid_row(0), valid_row(1)]
    rows[0]["disbursement_id"] = rows[1]["disbursement_id"] = None
    lab = gate.label(frame(spark, rows), history(spark, []))
    codes = [r.error_code for r in gate.error_log(lab).collect()]
    assert "DUPLICATE_IN_BATCH" not in codes


def test_rows_landed_twice_count_once_and_verdicts_are_batch_local(spark):
    rows = golden_batch()
    other = [dict(valid_row(i), batch_id=2) for i in range(5)]
    landed = frame(spark, rows + rows[:20] + other)
    lab = gate.label(landed, history(spark))
    assert lab.count() == 105
    first = {r.row_index: r.has_strong for r in lab.filter("batch_id = 1").collect()}
    alone = gate.label(frame(spark, rows), history(spark))
    assert first == {r.row_index: r.has_strong for r in alone.collect()}


def test_empty_batch_scores_100(spark):
    lab = gate.label(frame(spark, []), history(spark))
    m = monitoring.quality_metrics(lab, by=[]).collect()[0]
    assert (m.total_records, m.rejection_rate, m.overall_quality_score) == (0, 0.0, 100.0)
    obs = monitoring.key_observations(gate.error_log(lab)).collect()
    assert [r.kind for r in obs] == ["no_issues"]


def test_arrival_order_history(spark):
    first = [dict(valid_row(i), batch_id=1) for i in range(3)]
    resent = [dict(r, batch_id=2, ingested_at=dt.datetime(2026, 5, 11)) for r in first]
    lab = gate.label_in_arrival_order(frame(spark, first + resent), history(spark, []))
    verdict = {(r.batch_id, r.row_index): r.has_strong for r in lab.collect()}
    assert all(not verdict[(1, i)] for i in range(3))
    assert all(verdict[(2, i)] for i in range(3))


def test_gate_job_outputs_agree_with_the_labelling(spark):
    base = os.path.join(data_root(), "sf0.01")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{ckpt}/gate-test-{os.getpid()}"
    written = plans.run_gate(spark, base, out)
    direct = gate.labelled_batch(plans.labelled(spark, base))
    assert sorted(written.collect()) == sorted(direct.collect())
    rerun = plans.run_gate(spark, base, out)
    assert rerun.count() == direct.count()
    expected = plans.batch_quality_metrics(spark, base)
    metrics = spark.read.parquet(f"{out}/batch_metrics").select(*expected.columns)
    assert sorted(metrics.collect()) == sorted(expected.collect())
    monthly = plans.run_monthly_report(spark, base, f"{out}-monthly").collect()
    assert sum(r.total_records for r in monthly) == direct.count()


def test_rerunning_a_landing_date_replaces_only_that_date(spark):
    base = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, base)
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{ckpt}/gate-rerun-{os.getpid()}"
    plans.publish_gate(t.incoming_loans, t.loan_transactions, out)
    before = {r.landing_date: r["count"] for r in
              spark.read.parquet(f"{out}/error_log").groupBy("landing_date").count().collect()}
    first_date = min(before)
    firsts = t.incoming_loans.groupBy("batch_id").agg(
        utc_date(F.min("ingested_at")).alias("d"))
    one_day = t.incoming_loans.join(firsts.filter(F.col("d") == first_date), "batch_id")
    plans.publish_gate(one_day.drop("d"), t.loan_transactions, out)
    after = {r.landing_date: r["count"] for r in
             spark.read.parquet(f"{out}/error_log").groupBy("landing_date").count().collect()}
    assert after == before
