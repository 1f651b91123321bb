"""The scorecard backtest against a fit on whole vectors, and its laws; loans are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from loanscope import schemas
from loanscope.plans.risk import run_backtest
from tests.test_risk import newton_logistic


def loan(i, month, bad, region="CA"):
    rng = np.random.default_rng(i)
    day = dt.date(2025, month, 1 + i % 28)
    return (f"LN{i}", f"D{i}", "C", ["internal_core", "partner_platform"][i % 2], day, day,
            Decimal(int(rng.integers(1000, 9000)) + 500 * bad), Decimal(int(rng.integers(600, 2400))) / 10000,
            int(rng.choice([6, 12, 24])), "defaulted" if bad else "active", region, None, None)


@pytest.fixture(scope="module")
def loans():
    first = [loan(i, 1, 0) for i in range(20)]                      # one class only
    second = [loan(100 + i, 2, int(i % 3 == 0), ["CA", "NY", None][i % 3]) for i in range(45)]
    third = [loan(200 + i, 3, i % 2, ["TX", "NY"][i % 2]) for i in range(30)]    # a region not seen before
    return first, second, third


def run(spark, rows, folder):
    spark.createDataFrame(rows, schemas.LOAN_TRANSACTIONS).write.parquet(f"{folder}/loan_transactions.parquet")
    return {r.month: r for r in run_backtest(spark, str(folder), f"{folder}/out").collect()}


def test_each_month_is_scored_by_earlier_months(spark, loans, tmp_path):
    first, second, third = loans
    got = run(spark, first + second + third + third[:5], tmp_path / "all")
    assert set(got) == {"2025-02", "2025-03"}
    assert tuple(got["2025-02"])[1:] == (20, 45, pytest.approx(1 / 3), None, None)

    def inputs(rows):
        return np.array([[float(r[6]), float(r[7]), r[8], float(r[6]) / r[8], r[3] == "partner_platform",
                          r[10] == "NY"] for r in rows], float)

    train, y = inputs(first + second), np.array([r[9] == "defaulted" for r in first + second], float)
    mean, scale = train.mean(0), train.std(0)
    n = len(y)
    beta = newton_logistic((train - mean) / scale, y, np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum()))))
    score = 1 / (1 + np.exp(-((inputs(third) - mean) / scale @ beta[:-1] + beta[-1])))
    bad = np.array([r[9] == "defaulted" for r in third])
    wins = (score[bad][:, None] > score[~bad]).mean() + (score[bad][:, None] == score[~bad]).mean() / 2
    assert (got["2025-03"].train_rows, got["2025-03"].test_rows) == (65, 30)
    assert got["2025-03"].mean_default_prob == pytest.approx(score.mean(), abs=1e-4)
    assert got["2025-03"].auc == pytest.approx(wins)
    found = spark.read.parquet(f"{tmp_path}/all/out/coefficients").where("month = '2025-03'").collect()
    assert [r.coefficient for r in sorted(found, key=lambda r: r.feature) if r.feature == "intercept"] == [
        pytest.approx(beta[-1], abs=1e-4)]
    # Loans of later months change nothing.
    assert run(spark, first + second, tmp_path / "part") == {"2025-02": got["2025-02"]}
