"""Audit, constraint and reconciliation jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.operators import audit, constraints, kpis, reconcile
from loanscope.plans.gate import labelled
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, conform_tagged, write_and_read, write_table


def _core(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: getattr(t, name) for name in schemas.CORE_TABLES}


def audit_required_fields(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_required_fields(Tables(spark, base).incoming_loans)


def audit_amount(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_amount(Tables(spark, base).incoming_loans)


def audit_rate(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_rate(Tables(spark, base).incoming_loans)


def audit_id_format(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_id_format(Tables(spark, base).incoming_loans)


def audit_batch_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_batch_duplicates(Tables(spark, base).incoming_loans)


def audit_history_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.audit_history_duplicates(t.incoming_loans, t.loan_transactions)


def audit_ledger_imbalance(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_ledger_imbalance(Tables(spark, base).accounting_entries)


def audit_schedule_principal(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.audit_schedule_principal(t.repayment_schedule, t.loan_transactions)


def audit_charge_off(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_charge_off(Tables(spark, base).loan_transactions)


def audit_transfer_price(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_transfer_price(Tables(spark, base).loan_transfers)


def audit_region(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_region(Tables(spark, base).incoming_loans)


def audit_overdue_interest(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_overdue_interest(Tables(spark, base).repayment_schedule)


def audit_documented_rules(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.audit_documented_rules(t.loan_transactions, t.repayment_transactions,
                                        t.loan_transfers)


def constraint_not_null(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_not_null(_core(spark, base))


def constraint_unique(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_unique(_core(spark, base))


def constraint_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_foreign_key(_core(spark, base))


def constraint_range(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_range(_core(spark, base))


def constraint_domain(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_domain(_core(spark, base))


def constraint_shape(spark: SparkSession, base: str) -> DataFrame:
    return constraints.constraint_shape(_core(spark, base))


def reconcile_principal(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_principal(t.loan_transactions, t.repayment_schedule)


def reconcile_ledger(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.reconcile_ledger(Tables(spark, base).accounting_entries)


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_payments(t.repayment_transactions.drop("ingested_at"))


def reconcile_overpayment(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.reconcile_overpayment(Tables(spark, base).repayment_schedule)


def run_reconciliation(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The whole reconciliation job.

    Reads the core tables with their declared schemas, writes each check's
    failing rows to ``out/<check>/failures`` and its ten lowest-key failures to
    ``out/<check>/samples``, and writes and returns the summary.
    """
    t = Tables(spark, base)
    results = reconcile.check_results(t.loan_transactions, t.repayment_schedule,
                                      t.repayment_transactions.drop("ingested_at"),
                                      t.accounting_entries)
    for name, df in results.items():
        failures = write_and_read(df, f"{out}/{name}/failures")
        write_table(reconcile.sample_failures(failures, reconcile.CHECKS[name]),
                    f"{out}/{name}/samples")
        results[name] = failures
    return write_and_read(reconcile.reconcile_summary(results), f"{out}/summary")


def reconcile_core_tables(spark: SparkSession, base: str) -> DataFrame:
    return run_reconciliation(spark, base, new_work_dir(spark, "reconcile_core_tables"))


def run_conform(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Conform the five core tables to their declared schemas.

    Each table is read once and written once to ``out/<table>``, partitioned
    by ``status``: ``status=conformed`` holds the rows in the declared types,
    ``status=quarantined`` the rows with a value that does not fit, with the
    failing columns and the original values.  Returns one row of counts per
    table; the conformed and quarantined counts come from the written data.
    """
    rows = []
    for table in schemas.CORE_TABLES:
        raw = spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")
        written = write_and_read(conform_tagged(raw, table), f"{out}/{table}", ["status"],
                                 whole=True)
        tagged = (
            raw.select(F.lit("read").alias("_t"))
            .unionByName(written.select(F.col("status").alias("_t")))
        )
        rows.append(tagged.agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.col("_t") == "read").alias("rows_read"),
            F.count_if(F.col("_t") == "conformed").alias("rows_conformed"),
            F.count_if(F.col("_t") == "quarantined").alias("rows_quarantined"),
        ))
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def conform_core_tables(spark: SparkSession, base: str) -> DataFrame:
    return run_conform(spark, base, new_work_dir(spark, "conform_core_tables"))


def lifecycle_counts(spark: SparkSession, base: str) -> DataFrame:
    return kpis.lifecycle_counts(_core(spark, base))


def kpi_targets(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kpis.kpi_targets(labelled(spark, base), t.loan_transactions, t.repayment_schedule,
                            t.accounting_entries)


def monthly_monitoring(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kpis.monthly_monitoring(labelled(spark, base), t.loan_transactions,
                                   t.repayment_schedule, t.accounting_entries)
