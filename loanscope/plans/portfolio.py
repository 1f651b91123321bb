"""Portfolio analytics jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import portfolio as p
from loanscope.sources.tables import Tables


def _loans(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).loan_transactions


def portfolio_overview(spark: SparkSession, base: str) -> DataFrame:
    return p.portfolio_overview(_loans(spark, base))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    return p.amount_histogram(_loans(spark, base))


def rate_histogram(spark: SparkSession, base: str) -> DataFrame:
    return p.rate_histogram(_loans(spark, base))


def term_distribution(spark: SparkSession, base: str) -> DataFrame:
    return p.term_distribution(_loans(spark, base))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return p.status_distribution(_loans(spark, base))


def vintage_status(spark: SparkSession, base: str) -> DataFrame:
    return p.vintage_status(_loans(spark, base))


def lifecycle_kpis(spark: SparkSession, base: str) -> DataFrame:
    return p.lifecycle_kpis(_loans(spark, base))


def region_stats(spark: SparkSession, base: str) -> DataFrame:
    return p.region_stats(_loans(spark, base))


def region_extremes(spark: SparkSession, base: str) -> DataFrame:
    return p.region_extremes(p.region_stats(_loans(spark, base)))


def source_stats(spark: SparkSession, base: str) -> DataFrame:
    return p.source_stats(_loans(spark, base))


def source_gap(spark: SparkSession, base: str) -> DataFrame:
    return p.source_gap(p.source_stats(_loans(spark, base)))


def aging_all(spark: SparkSession, base: str) -> DataFrame:
    return p.aging_all(Tables(spark, base).repayment_schedule)


def aging_overdue(spark: SparkSession, base: str) -> DataFrame:
    return p.aging_overdue(Tables(spark, base).repayment_schedule)


def aging_totals(spark: SparkSession, base: str) -> DataFrame:
    return p.aging_totals(aging_overdue(spark, base))


def monthly_payment_status(spark: SparkSession, base: str) -> DataFrame:
    return p.monthly_payment_status(Tables(spark, base).repayment_transactions)


def monthly_collections(spark: SparkSession, base: str) -> DataFrame:
    return p.monthly_collections(Tables(spark, base).repayment_transactions)


def payment_kpis(spark: SparkSession, base: str) -> DataFrame:
    return p.payment_kpis(Tables(spark, base).repayment_transactions)


def collection_rate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return p.collection_rate(t.repayment_schedule, t.loan_transactions)


def transfer_summary(spark: SparkSession, base: str) -> DataFrame:
    return p.transfer_summary(Tables(spark, base).loan_transfers)


def transfer_loss(spark: SparkSession, base: str) -> DataFrame:
    return p.transfer_loss(Tables(spark, base).loan_transfers)


def customer_concentration(spark: SparkSession, base: str) -> DataFrame:
    return p.customer_concentration(_loans(spark, base))


def payment_posting_lag(spark: SparkSession, base: str) -> DataFrame:
    return p.payment_posting_lag(Tables(spark, base).repayment_transactions)
