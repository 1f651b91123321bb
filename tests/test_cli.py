"""The command line runs a job and shows a query."""

from __future__ import annotations

import os

from loanscope.__main__ import main
from tests.conftest import data_root


def test_show_and_run(spark, capsys):
    base = os.path.join(data_root(), "sf0.001")
    assert main(["show", "term_distribution", base]) == 0
    assert "term_months" in capsys.readouterr().out
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert main(["run", "reconcile", base, f"{ckpt}/cli-{os.getpid()}"]) == 0
    assert "overall" in capsys.readouterr().out
