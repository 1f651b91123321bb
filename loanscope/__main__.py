"""Command line: run one of the library's jobs over a folder of tables.

    python -m loanscope run gate /data/lending /out/gate
    python -m loanscope run servicing /data/lending /out/servicing --as-of 2026-05-04
    python -m loanscope validate-csv /data/lending /out/gate batch_17.csv batch_18.csv
    python -m loanscope show aging_overdue /data/lending

The session comes from ``spark-submit`` (or a local one when run directly);
jobs write under the output folder and print a short summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from loanscope.plans import audits, closing, gate, history, portfolio, receivables, risk, servicing
from loanscope.policy import Policy

JOBS = {
    "gate": lambda spark, base, out, policy: gate.run_gate(spark, base, out, policy),
    "monthly-report": lambda spark, base, out, policy: gate.run_monthly_report(
        spark, base, out, policy),
    "corrections": lambda spark, base, out, policy: gate.run_corrections(spark, base, out, policy),
    "trial-balance": lambda spark, base, out, policy: closing.run_trial_balance(spark, base, out),
    "journal-completeness": lambda spark, base, out, policy: closing.run_journal_completeness(
        spark, base, out),
    "rate-compliance": lambda spark, base, out, policy: receivables.run_rate_compliance(
        spark, base, out, policy.rate_cap),
    "cash-application": lambda spark, base, out, policy: receivables.run_cash_application(
        spark, base, out, policy),
    "loss-allowance": lambda spark, base, out, policy: receivables.run_loss_allowance(
        spark, base, out, policy=policy),
    "reconcile": lambda spark, base, out, policy: audits.run_reconciliation(spark, base, out),
    "conform": lambda spark, base, out, policy: audits.run_conform(spark, base, out),
    "servicing": lambda spark, base, out, policy: servicing.run_servicing(
        spark, base, out, policy),
    "scorecard": lambda spark, base, out, policy: risk.run_scorecard(spark, base, out, policy),
    "load-history": lambda spark, base, out, policy: history.run_history_load(spark, base, out),
}

REPORTS = {
    name: getattr(module, name)
    for module in (portfolio, audits, closing, gate, receivables, servicing, risk)
    for name in dir(module)
    if not name.startswith(("_", "run_")) and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanscope")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job that writes its outputs")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables")
    run.add_argument("out")
    run.add_argument("--as-of", type=dt.date.fromisoformat)
    run.add_argument("--payment-cutoff", type=dt.date.fromisoformat)
    files = sub.add_parser("validate-csv", help="validate headed CSV batch files")
    files.add_argument("tables")
    files.add_argument("out")
    files.add_argument("files", nargs="+")
    show = sub.add_parser("show", help="print a query's result")
    show.add_argument("query", choices=sorted(REPORTS))
    show.add_argument("tables")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"loanscope-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "run":
        policy = Policy(as_of=args.as_of or Policy().as_of, payment_cutoff=args.payment_cutoff)
        JOBS[args.job](spark, args.tables, args.out, policy).show(20, truncate=False)
    elif args.command == "validate-csv":
        gate.run_gate_on_csv(spark, args.files, args.tables, args.out)
        gate.record_counts(spark, args.out).show()
    else:
        REPORTS[args.query](spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
