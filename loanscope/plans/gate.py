"""Gate and monitoring jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``incoming_loans``, ``loan_transactions`` ...) and returns a DataFrame.  The
whole-job functions also write their outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.functions.columns import utc_date
from loanscope.operators import corrections, gate, monitoring
from loanscope.policy import DEFAULT, Policy
from loanscope.session import new_work_dir
from loanscope.sources.tables import (
    Tables,
    read_incoming_csv,
    replace_partitions,
    write_and_read,
    write_table,
)


def labelled(spark: SparkSession, base: str, policy: Policy = DEFAULT) -> DataFrame:
    t = Tables(spark, base)
    return gate.label(t.incoming_loans, gate.history_ids_of(t.loan_transactions), policy)


def validation_error_log(spark: SparkSession, base: str) -> DataFrame:
    return gate.error_log(labelled(spark, base))


def accepted_loans(spark: SparkSession, base: str) -> DataFrame:
    return gate.accepted(labelled(spark, base))


def rejected_loans(spark: SparkSession, base: str) -> DataFrame:
    return gate.rejected(labelled(spark, base))


def batch_quality_metrics(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quality_metrics(labelled(spark, base))


def issue_summary(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.issue_summary(validation_error_log(spark, base))


def batch_summary(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.batch_summary(gate.labelled_batch(labelled(spark, base)))


def rejection_by_source(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.rejection_by_source(gate.labelled_batch(labelled(spark, base)))


def issues_by_code(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.issues_by_code(validation_error_log(spark, base))


def top_strong_issue(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.top_strong_issue(validation_error_log(spark, base))


def key_observations(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.key_observations(validation_error_log(spark, base))


def quality_assessment(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quality_assessment(labelled(spark, base))


def landing_dates(incoming: DataFrame) -> DataFrame:
    """Each batch's landing date: the UTC date of its first arrival."""
    return incoming.groupBy("batch_id").agg(utc_date(F.min("ingested_at")).alias("landing_date"))


def run_gate(spark: SparkSession, base: str, out: str, policy: Policy = DEFAULT) -> DataFrame:
    """The whole gate job over the stored ``incoming_loans`` table (see
    :func:`publish_gate`)."""
    t = Tables(spark, base)
    return publish_gate(t.incoming_loans, t.loan_transactions, out, policy)


def run_gate_on_csv(spark: SparkSession, landed: str | list[str], base: str, out: str,
                    policy: Policy = DEFAULT, batch_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """The whole gate job over headed CSV batch files: one batch per file, its id the number
    that ``batch_pattern`` finds in the file's path, checked against the stored loan book.

    Writes ``accepted``, ``rejected`` and ``error_log`` under ``out`` as headed CSV, and the
    labelled records they come from as ``labelled``; a rerun overwrites them.
    """
    incoming = read_incoming_csv(spark, landed, batch_pattern)
    # Positions are unique, so no record needs to be looked up twice.
    lab = gate.label(incoming, gate.history_ids_of(Tables(spark, base).loan_transactions), policy, dedupe=False)
    lab = write_and_read(lab, f"{out}/labelled")
    write_table(gate.accepted(lab), f"{out}/accepted", fmt="csv")
    write_table(gate.rejected(lab), f"{out}/rejected", fmt="csv")
    write_table(gate.error_log(lab), f"{out}/error_log", fmt="csv")
    return gate.labelled_batch(lab)


def record_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row for a finished CSV gate job: incoming, accepted and rejected records, and issues."""
    return spark.read.parquet(f"{out}/labelled").agg(
        F.count(F.lit(1)).alias("incoming"), F.count_if(~F.col("has_strong")).alias("accepted"),
        F.count_if("has_strong").alias("rejected"),
        F.coalesce(F.sum(F.size("errors")), F.lit(0)).alias("issues"))


def run_corrections(spark: SparkSession, base: str, out: str, policy: Policy = DEFAULT) -> DataFrame:
    """Follow every rejected record to the later batch that corrects it.

    Writes ``corrections`` and, for the systems that sent them, the ``uncorrected`` records
    with their errors in a folder for each known source system, and one for all others.
    """
    incoming = Tables(spark, base).incoming_loans
    lab = labelled(spark, base, policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = write_and_read(corrections.follow(lab, corrections.arrivals(incoming)), f"{out}/corrections")
    finally:
        lab.unpersist()
    write_table(found.where("corrected_batch_id is null").withColumn(
        "sent_by", F.when(F.col("source_system").isin(schemas.SOURCE_SYSTEMS), F.col("source_system"))
        .otherwise("unknown")), f"{out}/uncorrected", ["sent_by"], whole=True)
    return found


def partner_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records with their errors and the batch that corrects them."""
    return run_corrections(spark, base, new_work_dir(spark, "partner_corrections"))


def publish_gate(incoming: DataFrame, loans: DataFrame, out: str,
                 policy: Policy = DEFAULT) -> DataFrame:
    """Validate every landed batch and publish the outputs.

    Writes ``accepted``, ``rejected``, ``error_log``, ``batch_metrics`` and
    ``issue_summary`` under ``out``, each partitioned by batch and with the
    batch's landing date.  Rerunning a batch replaces all its outputs, also those
    that have no rows now, and leaves other batches alone.

    Returns the labelled batches of this run read back from the written outputs.
    """
    dates = landing_dates(incoming)
    lab = gate.label(incoming, gate.history_ids_of(loans), policy)
    # Rows of a batch are brought together, so that each output has few files for it however
    # many tasks there are; a very large batch is still shared between tasks.
    lab = lab.join(dates, "batch_id").hint("rebalance", "batch_id").persist(StorageLevel.MEMORY_AND_DISK)
    batches = lab.select("batch_id", "landing_date").distinct()

    def publish(rows: DataFrame, name: str) -> DataFrame:
        stored = replace_partitions(rows, f"{out}/{name}", "batch_id", batches)
        return stored.join(batches.select("batch_id"), "batch_id", "left_semi")

    try:
        acc = publish(gate.accepted(lab).join(batches, "batch_id"), "accepted")
        rej = publish(gate.rejected(lab).join(batches, "batch_id"), "rejected")
        log = publish(lab.select("landing_date", *gate.ROW_KEY, "loan_id", "disbursement_id",
                                 F.inline("errors")), "error_log")
        publish(monitoring.quality_metrics(lab, ["landing_date", "batch_id"], policy),
                "batch_metrics")
        publish(monitoring.issue_summary(log, ["landing_date", "batch_id"]), "issue_summary")
    finally:
        lab.unpersist()
    cols = ["batch_id", "row_index", *gate.schemas.LOAN_FIELDS, "validation_status",
            "has_soft_warning"]
    # Rejected rows carry no warning column; their flag is rebuilt from the log.
    soft = (log.filter(F.col("rule_type") == gate.SOFT)
            .select("batch_id", "row_index").distinct().withColumn("_soft", F.lit(True)))
    rej = rej.join(soft, ["batch_id", "row_index"], "left").withColumn(
        "has_soft_warning", F.coalesce(F.col("_soft"), F.lit(False)))
    return acc.select(*cols).unionByName(rej.select(*cols))


def validate_incoming_batches(spark: SparkSession, base: str) -> DataFrame:
    """Run the gate job into a fresh folder of the shared work area."""
    return run_gate(spark, base, new_work_dir(spark, "validate_incoming_batches"))


def run_monthly_report(spark: SparkSession, base: str, out: str,
                       policy: Policy = DEFAULT) -> DataFrame:
    """The monthly data-quality report job, per arrival month.

    Writes ``metrics``, ``issue_summary``, ``key_observations`` and
    ``assessment`` under ``out`` partitioned by month (a rerun replaces the
    months it covers) and returns the metrics with the assessment columns.
    """
    arrived = monitoring.batch_months(Tables(spark, base).incoming_loans)
    lab = labelled(spark, base, policy).join(arrived, "batch_id").persist(
        StorageLevel.MEMORY_AND_DISK)
    months = lab.select("month").distinct()

    def publish(rows: DataFrame, name: str) -> DataFrame:
        stored = replace_partitions(rows, f"{out}/{name}", "month", months)
        return stored.join(months, "month", "left_semi")

    try:
        report = publish(monitoring.monthly_report(lab.drop("month"), policy), "metrics")
        log = lab.select("month", *gate.ROW_KEY, "loan_id", "disbursement_id",
                         F.inline("errors"))
        publish(monitoring.issue_summary(log, ["month"]), "issue_summary")
        publish(monitoring.key_observations(log, ["month"], lab.select("month")),
                "key_observations")
        publish(report.select("month", "rejection_rate", "rejection_tier", "has_issues",
                              "has_soft_warnings"), "assessment")
    finally:
        lab.unpersist()
    cols = ["month", *monitoring.METRIC_COLUMNS, "rejection_tier", "has_issues",
            "has_soft_warnings"]
    return report.select(*cols)


def monthly_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return run_monthly_report(spark, base, new_work_dir(spark, "monthly_quality_report"))
