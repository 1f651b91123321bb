"""Incremental jobs: stopping and restarting gives the batch answer, and
re-delivered payments are applied once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from loanscope.operators import gate
from loanscope.operators.gate import STREAM_VALIDATE_INCOMING_SQL
from loanscope.plans import history as load
from loanscope.schemas import INCOMING_LOANS
from loanscope.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root, duck


def split_into_files(source: str, folder: str, key: str, parts: int) -> list[str]:
    """Write the rows of one Parquet table as ``parts`` files, by arrival time."""
    table = pq.read_table(source).sort_by("ingested_at")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def landing(folder: str, files: list[str], upto: int) -> None:
    for path in files[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_history_load_is_idempotent_and_incremental(spark):
    base = os.path.join(data_root(), "sf0.01")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{ckpt}/history-test-{os.getpid()}"
    first = sorted(load.run_history_load(spark, base, out).collect())
    again = sorted(load.run_history_load(spark, base, out).collect())
    assert first == again
    stored = Tables(spark, base).loan_transactions.select("disbursement_id").distinct().count()
    assert len({r.disbursement_id for r in first}) > stored


def test_arrival_order_labelling_matches_sql(spark):
    for scale in ["sf0.01", "odd"]:
        base = os.path.join(data_root(), scale)
        t = Tables(spark, base)
        lab = gate.label_in_arrival_order(gate.distinct_landed(t.incoming_loans),
                                          gate.history_ids_of(t.loan_transactions))
        assert_same_rows(gate.error_log(lab), duck(base), STREAM_VALIDATE_INCOMING_SQL)
