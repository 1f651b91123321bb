"""Quality monitoring of validated batches: metrics, issue rankings, findings.

All of these aggregate the labelled rows or the error log.  The groupings are
small (a handful of rule and field combinations, one row per batch or month),
so ordering them is cheap; the heavy lifting is the partial aggregation over
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import is_absent, round_float, utc_date
from loanscope.operators import gate
from loanscope.policy import DEFAULT, Policy

METRIC_COLUMNS = [
    "total_records", "accepted_records", "rejected_records", "acceptance_rate",
    "rejection_rate", "strong_error_count", "soft_warning_count", "soft_warning_rate",
    "overall_quality_score",
]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 on an empty denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _count_rows(rule_type: str) -> Column:
    return F.sum(F.size(F.filter("errors", lambda e: e["rule_type"] == rule_type))).cast("long")


def metric_aggregates() -> list[Column]:
    """Partial-aggregatable counts over labelled rows."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("has_strong")).alias("accepted_records"),
        F.count_if(F.col("has_strong")).alias("rejected_records"),
        F.coalesce(_count_rows("strong"), F.lit(0).cast("long")).alias("strong_error_count"),
        F.coalesce(_count_rows("soft"), F.lit(0).cast("long")).alias("soft_warning_count"),
        F.count_if(F.col("has_soft_warning")).alias("_soft_rows"),
    ]


def metric_columns(policy: Policy = DEFAULT) -> list[Column]:
    """Rates and score from the counts of :func:`metric_aggregates`."""
    total = F.col("total_records")
    rej = _ratio(F.col("rejected_records"), total)
    soft = _ratio(F.col("_soft_rows"), total)
    return [
        F.col("total_records").cast("long").alias("total_records"),
        F.col("accepted_records").cast("long").alias("accepted_records"),
        F.col("rejected_records").cast("long").alias("rejected_records"),
        round_float(_ratio(F.col("accepted_records"), total), 4).alias("acceptance_rate"),
        round_float(rej, 4).alias("rejection_rate"),
        F.col("strong_error_count"),
        F.col("soft_warning_count"),
        round_float(soft, 4).alias("soft_warning_rate"),
        round_float(100.0 - policy.rejection_weight * rej - policy.soft_weight * soft, 2)
        .alias("overall_quality_score"),
    ]


def quality_metrics(labelled: DataFrame, by: list[str] | None = None,
                    policy: Policy = DEFAULT) -> DataFrame:
    """Counts, rates and the quality score per group (per batch by default).

    With ``by=[]`` the whole input is one group; an empty input still gives a
    row with rates 0 and score 100.
    """
    by = ["batch_id"] if by is None else by
    grouped = labelled.groupBy(*by).agg(*metric_aggregates())
    return grouped.select(*by, *metric_columns(policy))


def issue_summary(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Issue counts by (rule_type, field, error_code), largest first."""
    by = ["batch_id"] if by is None else by
    return (
        log.groupBy(*by, "rule_type", "field", "error_code")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .orderBy(*by, F.desc("issue_count"), "rule_type", "field", "error_code")
    )


def batch_summary(labelled_batch: DataFrame) -> DataFrame:
    """Total, accepted, rejected and rejection percentage per batch."""
    return labelled_batch.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("validation_status") == "accepted").alias("accepted_records"),
        F.count_if(F.col("validation_status") == "rejected").alias("rejected_records"),
    ).withColumn(
        "rejection_rate_pct",
        F.round(100.0 * F.col("rejected_records") / F.col("total_records"), 2),
    )


def rejection_by_source(labelled_batch: DataFrame) -> DataFrame:
    """Rejection rate per landed source system, worst first (absent sources form
    one null group)."""
    source = F.when(~is_absent("source_system"), F.col("source_system"))
    return (
        labelled_batch.groupBy(source.alias("source_system"))
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("validation_status") == "rejected").alias("rejected_records"),
        )
        .withColumn("rejection_rate_pct",
                    F.round(100.0 * F.col("rejected_records") / F.col("total_records"), 2))
        .orderBy(F.desc("rejection_rate_pct"), "source_system")
    )


def issues_by_code(log: DataFrame) -> DataFrame:
    """Issue counts per (rule_type, error_code), summed across fields."""
    return (
        log.groupBy("rule_type", "error_code")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .orderBy("rule_type", "error_code")
    )


def top_strong_issue(log: DataFrame) -> DataFrame:
    """Number of strong errors and the most frequent strong code ('N/A' if none)."""
    codes = (
        log.filter(F.col("rule_type") == "strong")
        .groupBy("error_code").agg(F.count(F.lit(1)).alias("n"))
    )
    return codes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("strong_error_count"),
        F.coalesce(
            F.min_by("error_code", F.struct((-F.col("n")).alias("k"), F.col("error_code"))),
            F.lit("N/A"),
        ).alias("top_strong_code"),
    )


def key_observations(log: DataFrame, by: list[str] | None = None,
                     groups: DataFrame | None = None) -> DataFrame:
    """Findings as rows: the three largest issues, a duplicate-risk and a
    capture-gap finding when they apply, or one 'no_issues' row.

    The grouped issues have one row per (rule, field, code) combination, a
    small and bounded set, so ranking them with a window is cheap.
    """
    by = by or []
    issues = log.groupBy(*by, "rule_type", "field", "error_code").agg(
        F.count(F.lit(1)).alias("issue_count"))
    order = Window.partitionBy(*by).orderBy(
        F.desc("issue_count"), "rule_type", "field", "error_code") if by else Window.orderBy(
        F.desc("issue_count"), "rule_type", "field", "error_code")
    top = (
        issues.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= 3)
        .select(*by, F.lit("top_issue").alias("kind"), "rank", "rule_type", "field",
                "error_code", F.col("issue_count").cast("long"))
    )
    flags = issues.groupBy(*by).agg(
        F.bool_or(F.col("error_code").contains("DUPLICATE")).alias("dup"),
        F.bool_or(F.col("error_code").contains("MISSING_REQUIRED_FIELD")).alias("gap"),
    )
    kinds = F.inline(F.array_compact(F.array(
        F.when(F.col("dup"), F.struct(F.lit("duplicate_risk").alias("kind"))),
        F.when(F.col("gap"), F.struct(F.lit("capture_gap").alias("kind"))),
    )))

    def empty_finding(kind: str) -> list[Column]:
        return [F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("rank"),
                F.lit(None).cast("string").alias("rule_type"),
                F.lit(None).cast("string").alias("field"),
                F.lit(None).cast("string").alias("error_code"),
                F.lit(None).cast("long").alias("issue_count")]

    findings = flags.select(*by, kinds).select(*by, "kind", *empty_finding("kind")[1:])
    out = top.unionByName(findings)
    if not by:
        # A single summary: an empty log yields exactly one 'no_issues' row.
        total = log.agg(F.count(F.lit(1)).alias("n"))
        none = total.filter(F.col("n") == 0).select(*empty_finding("no_issues"))
        out = out.unionByName(none)
    elif groups is not None:
        # Groups (such as months) that have no log rows get a 'no_issues' row.
        quiet = groups.select(*by).distinct().join(issues.select(*by).distinct(), by, "left_anti")
        out = out.unionByName(quiet.select(*by, *empty_finding("no_issues")))
    return out


def rejection_tier(rejected_fraction: Column, policy: Policy = DEFAULT) -> Column:
    return (
        F.when(rejected_fraction >= policy.high_rejection_tier, "high")
        .when(rejected_fraction > 0, "small")
        .otherwise("none")
    )


def quality_assessment(labelled: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """One row: rejection rate and tier, whether any issue or soft warning exists."""
    agg = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("has_strong")).alias("rej"),
        F.coalesce(F.bool_or(F.size("errors") > 0), F.lit(False)).alias("has_issues"),
        F.coalesce(F.bool_or(F.col("has_soft_warning")), F.lit(False)).alias("has_soft_warnings"),
    )
    rate = _ratio(F.col("rej"), F.col("n"))
    return agg.select(
        rate.alias("rejection_rate"),
        rejection_tier(rate, policy).alias("rejection_tier"),
        "has_issues", "has_soft_warnings",
    )


def batch_months(labelled: DataFrame) -> DataFrame:
    """Each batch's arrival month (yyyy-MM, UTC) from its first ``ingested_at``."""
    return labelled.groupBy("batch_id").agg(
        F.date_format(utc_date(F.min("ingested_at")), "yyyy-MM").alias("month"))


def monthly_report(labelled: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per arrival month: the batch metrics computed over the month's rows, with
    the rejection tier and issue flags."""
    months = batch_months(labelled)
    rows = labelled.join(months, "batch_id")
    grouped = rows.groupBy("month").agg(
        *metric_aggregates(),
        F.bool_or(F.size("errors") > 0).alias("has_issues"),
    )
    total = F.col("total_records")
    return grouped.select(
        "month", *metric_columns(policy),
        rejection_tier(_ratio(F.col("rejected_records"), total), policy).alias("rejection_tier"),
        "has_issues",
        (F.col("soft_warning_count") > 0).alias("has_soft_warnings"),
    )


# Equivalent SQL (DuckDB dialect) of the monitoring queries, built on the
# gate's SQL.  Batch rates and scores use half-even rounding, like
# ``round_float``.
def _metrics_sql(key: str, source: str) -> str:
    return f"""
SELECT {key}, count(*) AS total_records,
       count(*) FILTER (WHERE NOT has_strong) AS accepted_records,
       count(*) FILTER (WHERE has_strong) AS rejected_records,
       round_even(count(*) FILTER (WHERE NOT has_strong) / count(*), 4) AS acceptance_rate,
       round_even(count(*) FILTER (WHERE has_strong) / count(*), 4) AS rejection_rate,
       coalesce(sum(n_strong), 0) AS strong_error_count,
       coalesce(sum(n_soft), 0) AS soft_warning_count,
       round_even(count(*) FILTER (WHERE has_soft_warning) / count(*), 4) AS soft_warning_rate,
       round_even(100 - 70 * (count(*) FILTER (WHERE has_strong) / count(*))
                 - 10 * (count(*) FILTER (WHERE has_soft_warning) / count(*)), 2)
         AS overall_quality_score
FROM (SELECT lab.*, c.n_strong, c.n_soft FROM {source} lab LEFT JOIN (
        SELECT batch_id, row_index, count(*) FILTER (WHERE rule_type = 'strong') AS n_strong,
               count(*) FILTER (WHERE rule_type = 'soft') AS n_soft
        FROM log GROUP BY ALL) c USING (batch_id, row_index))
GROUP BY {key}
"""


BATCH_QUALITY_METRICS_SQL = gate.GATE_SQL_CTES + _metrics_sql("batch_id", "lab")

ISSUE_SUMMARY_SQL = gate.GATE_SQL_CTES + """
SELECT batch_id, rule_type, field, error_code, count(*) AS issue_count FROM log
GROUP BY ALL ORDER BY batch_id, issue_count DESC, rule_type, field, error_code
"""

BATCH_SUMMARY_SQL = gate.GATE_SQL_CTES + """
SELECT batch_id, count(*) AS total_records,
       count(*) FILTER (WHERE NOT has_strong) AS accepted_records,
       count(*) FILTER (WHERE has_strong) AS rejected_records,
       round(100.0 * count(*) FILTER (WHERE has_strong) / count(*), 2) AS rejection_rate_pct
FROM lab GROUP BY batch_id
"""

REJECTION_BY_SOURCE_SQL = gate.GATE_SQL_CTES + f"""
SELECT CASE WHEN NOT {gate.sql_absent('source_system')} THEN source_system END
         AS source_system,
       count(*) AS total_records, count(*) FILTER (WHERE has_strong) AS rejected_records,
       round(100.0 * count(*) FILTER (WHERE has_strong) / count(*), 2) AS rejection_rate_pct
FROM lab GROUP BY 1 ORDER BY rejection_rate_pct DESC
"""

ISSUES_BY_CODE_SQL = gate.GATE_SQL_CTES + """
SELECT rule_type, error_code, count(*) AS issue_count FROM log
GROUP BY ALL ORDER BY rule_type, error_code
"""

TOP_STRONG_ISSUE_SQL = gate.GATE_SQL_CTES + """
SELECT count(*) AS strong_error_count,
       coalesce((SELECT error_code FROM log WHERE rule_type = 'strong' GROUP BY error_code
                 ORDER BY count(*) DESC, error_code LIMIT 1), 'N/A') AS top_strong_code
FROM log WHERE rule_type = 'strong'
"""

QUALITY_ASSESSMENT_SQL = gate.GATE_SQL_CTES + """
SELECT coalesce(count(*) FILTER (WHERE has_strong) / nullif(count(*), 0), 0) AS rejection_rate,
       CASE WHEN coalesce(count(*) FILTER (WHERE has_strong) / nullif(count(*), 0), 0) >= 0.10
            THEN 'high'
            WHEN count(*) FILTER (WHERE has_strong) > 0 THEN 'small' ELSE 'none' END
         AS rejection_tier,
       (SELECT count(*) > 0 FROM log) AS has_issues,
       (SELECT count(*) > 0 FROM log WHERE rule_type = 'soft') AS has_soft_warnings
FROM lab
"""

KEY_OBSERVATIONS_SQL = gate.GATE_SQL_CTES + """
, issues AS (SELECT rule_type, field, error_code, count(*) AS issue_count FROM log GROUP BY ALL)
SELECT 'top_issue' AS kind,
       row_number() OVER (ORDER BY issue_count DESC, rule_type, field, error_code)::INT
         AS rank, rule_type, field, error_code, issue_count
FROM issues QUALIFY rank <= 3
UNION ALL
SELECT 'duplicate_risk', NULL, NULL, NULL, NULL, NULL
WHERE EXISTS (SELECT 1 FROM issues WHERE error_code LIKE '%DUPLICATE%')
UNION ALL
SELECT 'capture_gap', NULL, NULL, NULL, NULL, NULL
WHERE EXISTS (SELECT 1 FROM issues WHERE error_code LIKE '%MISSING_REQUIRED_FIELD%')
UNION ALL
SELECT 'no_issues', NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM issues)
"""

MONTHLY_QUALITY_REPORT_SQL = gate.GATE_SQL_CTES + """
, months AS (SELECT batch_id, strftime(timezone('UTC', min(ingested_at)), '%Y-%m') AS month
             FROM landed GROUP BY batch_id),
lab_m AS (SELECT lab.*, months.month FROM lab JOIN months USING (batch_id)),
m AS (""" + _metrics_sql("month", "lab_m") + """)
SELECT m.*,
       CASE WHEN rejected_records / total_records >= 0.10 THEN 'high'
            WHEN rejected_records > 0 THEN 'small' ELSE 'none' END AS rejection_tier,
       EXISTS (SELECT 1 FROM log JOIN months USING (batch_id) WHERE months.month = m.month)
         AS has_issues,
       soft_warning_count > 0 AS has_soft_warnings
FROM m
"""
