"""Running totals that restart within groups, against a plain loop."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.functions.ordering import cumulative_sums


@pytest.mark.parametrize("partitions,inclusive", [(1, True), (7, True), (7, False)])
def test_totals_restart_in_each_group_however_large(spark, partitions, inclusive):
    rng = np.random.default_rng(partitions)
    # One group holds most rows and spans several partitions.
    rows = [("big" if rng.random() < 0.8 else f"g{rng.integers(9)}", i, int(rng.integers(-50, 50)))
            for i in range(900)]
    df = spark.createDataFrame(rows, "g string, k long, v long").withColumn("m", F.col("v").cast("decimal(15,2)") / 4)
    df = df.withColumn("m", F.col("m").cast("decimal(15,2)"))
    got = cumulative_sums(df, ["k"], ["v", "m"], partitions, inclusive, within=["g"]).collect()
    seen, want = defaultdict(int), {}
    cents = {r["k"]: r["m"] for r in got}
    money = defaultdict(int)
    for g, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if not inclusive:
            want[k] = seen[g], money[g]
        seen[g] += v
        money[g] += cents[k]
        if inclusive:
            want[k] = seen[g], money[g]
    assert {r["k"]: (r["cum_v"], r["cum_m"]) for r in got} == want


def test_filters_do_not_change_totals(spark):
    df = spark.range(100).withColumn("v", F.lit(1))
    assert cumulative_sums(df, ["id"], ["v"], 3).where("id = 99").first()["cum_v"] == 100
