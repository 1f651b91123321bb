"""Reruns replace what a job wrote before, and value grids have no size limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.plans import gate
from loanscope.sources.tables import replace_partitions, write_and_read, write_table


@pytest.fixture
def many_tasks(spark):
    """Shuffles keep all their partitions, as they do on large tables."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def files_in(folder, key: str) -> dict[str, int]:
    return {part.name: len(list(part.glob("*.parquet"))) for part in folder.glob(f"{key}=*")}


def test_whole_overwrite_drops_partitions_that_are_no_longer_filled(spark, tmp_path):
    rows = spark.range(10).withColumn("month", F.col("id") % 3)
    assert write_and_read(rows, f"{tmp_path}/t", ["month"], whole=True).count() == 10
    again = write_and_read(rows.where("month = 1"), f"{tmp_path}/t", ["month"], whole=True)
    assert {r["month"] for r in again.collect()} == {1}
    # Without it, only the months present are replaced.
    other = write_and_read(rows.where("month = 2"), f"{tmp_path}/t", ["month"])
    assert {r["month"] for r in other.collect()} == {1, 2}


def test_covered_partitions_are_replaced_even_by_nothing(spark, tmp_path):
    rows = spark.range(10).withColumn("batch_id", F.col("id") % 3)
    path, batches = f"{tmp_path}/t", rows.select("batch_id")
    assert replace_partitions(rows.where("false"), path, "batch_id", batches).count() == 0
    assert spark.read.parquet(path).columns == ["id", "batch_id"]
    assert replace_partitions(rows, path, "batch_id", batches).count() == 10
    left = replace_partitions(rows.where("false"), path, "batch_id", batches.where("batch_id = 1"))
    assert {r["batch_id"] for r in left.collect()} == {0, 2}


def test_corrected_batch_replaces_its_outputs_and_spares_others_of_the_day(spark, tmp_path):
    # Made-up loans: the amount of batch 1 is wrong at first, then corrected.
    def landed(batch: int, amount: str):
        row = {"loan_id": f"LN{batch:06d}", "disbursement_id": f"DISB-2026-{batch:06d}",
               "customer_id": "C1", "source_system": "core", "transaction_date": "2026-01-02",
               "accounting_date": "2026-01-02", "disbursement_amount": amount,
               "interest_rate": "0.1", "term_months": "12", "loan_status": "active", "region": "North"}
        return spark.range(1).select(
            F.lit(batch).cast("long").alias("batch_id"), F.lit(0).cast("long").alias("row_index"),
            *[F.lit(row[c]).alias(c) for c in schemas.LOAN_FIELDS],
            F.lit("2026-01-03 00:00:00").cast("timestamp").alias("ingested_at"))

    loans = spark.createDataFrame([], "disbursement_id string")
    out = f"{tmp_path}/gate"

    def codes():
        return {(r["batch_id"], r["error_code"]) for r in spark.read.parquet(f"{out}/error_log").collect()}

    gate.publish_gate(landed(1, "-5"), loans, out)
    assert (1, "INVALID_AMOUNT") in codes()
    gate.publish_gate(landed(2, "-5"), loans, out)
    again = gate.publish_gate(landed(1, "5"), loans, out)
    assert again.count() == 1
    assert (1, "INVALID_AMOUNT") not in codes() and (2, "INVALID_AMOUNT") in codes()
    assert {r["batch_id"] for r in spark.read.parquet(f"{out}/rejected").collect()} >= {2}


def test_partitions_are_gathered_into_few_files(spark, tmp_path, many_tasks):
    rows = spark.range(0, 600, numPartitions=20).withColumn("month", F.col("id") % 3)
    write_table(rows, f"{tmp_path}/t", ["month"], whole=True, gather=True)
    assert files_in(tmp_path / "t", "month") == {f"month={m}": 1 for m in range(3)}
    assert spark.read.parquet(f"{tmp_path}/t").count() == 600


def test_gate_writes_few_files_for_a_batch(spark, tmp_path, many_tasks):
    # Made-up loans: three batches of 200, every other one without an amount.
    n = F.col("id")
    row = {"loan_id": F.format_string("LN%06d", n), "disbursement_id": F.format_string("DISB20260102%06d", n),
           "disbursement_amount": F.when(n % 2 == 0, "100"), "interest_rate": F.lit("0.1"), "term_months": F.lit("12")}
    landed = spark.range(0, 600, numPartitions=20).select(
        (n % 3).alias("batch_id"), n.alias("row_index"),
        *[row.get(c, F.lit("2026-01-02")).alias(c) for c in schemas.LOAN_FIELDS],
        F.lit("2026-01-03 00:00:00").cast("timestamp").alias("ingested_at"))
    found = gate.publish_gate(landed, spark.createDataFrame([], "disbursement_id string"), f"{tmp_path}/gate")
    assert dict(found.groupBy("validation_status").count().collect()) == {"accepted": 300, "rejected": 300}
    for name in ("accepted", "rejected", "error_log"):
        assert files_in(tmp_path / "gate" / name, "batch_id") == {f"batch_id={b}": 1 for b in range(3)}
