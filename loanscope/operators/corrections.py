"""Following rejected records to the batch that corrects them.

A record is corrected by the first batch that arrives after its own and holds an
accepted record with the same loan id.  Batches that arrive later still never
change that answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import is_missing, utc_date
from loanscope.operators.gate import GATE_SQL_CTES, STRONG, sql_missing


def arrivals(incoming: DataFrame) -> DataFrame:
    """When each batch first arrived: ``batch_id`` and ``arrived``."""
    return incoming.groupBy("batch_id").agg(F.min("ingested_at").alias("arrived"))


def next_accepted(labelled: DataFrame, arrived: DataFrame) -> DataFrame:
    """For each loan id and batch, the first later batch that accepts that loan id.

    Records are first reduced to one row per loan id and batch, so an id that fills
    whole batches is followed through batches, not records.
    """
    held = labelled.where(~is_missing("loan_id")).groupBy("loan_id", "batch_id").agg(
        F.bool_or(~F.col("has_strong")).alias("_accepts")).join(arrived, "batch_id")
    # From the last batch back to the first, the latest acceptance seen is the next one.
    after = Window.partitionBy("loan_id").orderBy(F.desc("arrived"), F.desc("batch_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    return held.select("loan_id", "batch_id", "arrived", F.last(
        F.when(F.col("_accepts"), F.struct("batch_id", "arrived")), ignorenulls=True).over(after).alias("_next"))


def follow(labelled: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per rejected record: its strong error codes and the batch that corrects it.

    ``corrected_batch_id`` and ``days_to_correct`` (between the UTC dates of the two
    arrivals) are null for records without a loan id and those not corrected yet.
    """
    codes = F.array_sort(F.array_distinct(F.transform(
        F.filter("errors", lambda e: e["rule_type"] == STRONG), lambda e: e["error_code"])))
    rejected = labelled.where("has_strong").select(
        "batch_id", "row_index", "source_system", "loan_id", codes.alias("error_codes"))
    later = next_accepted(labelled, arrived).where("_next is not null").select(
        "loan_id", "batch_id", F.col("_next.batch_id").alias("corrected_batch_id"),
        F.datediff(utc_date("_next.arrived"), utc_date("arrived")).alias("days_to_correct"))
    return rejected.join(later, ["batch_id", "loan_id"], "left").select(
        "batch_id", "row_index", "source_system", "loan_id", "error_codes", "corrected_batch_id",
        "days_to_correct")


PARTNER_CORRECTIONS_SQL = GATE_SQL_CTES + f"""
, arrived AS (SELECT batch_id, min(ingested_at) AS came FROM incoming_loans GROUP BY batch_id),
accepted AS (
  SELECT DISTINCT loan_id, batch_id, came FROM lab JOIN arrived USING (batch_id)
  WHERE NOT has_strong
),
r AS (SELECT lab.*, came FROM lab JOIN arrived USING (batch_id) WHERE has_strong),
later AS (
  SELECT r.batch_id, r.row_index, a.batch_id AS next_id, a.came AS next_came,
         row_number() OVER (PARTITION BY r.batch_id, r.row_index ORDER BY a.came, a.batch_id) AS k
  FROM r JOIN accepted a ON a.loan_id = r.loan_id AND (a.came, a.batch_id) > (r.came, r.batch_id)
  WHERE NOT {sql_missing('r.loan_id')}
)
SELECT r.batch_id, r.row_index, source_system, r.loan_id,
       (SELECT list_sort(list_distinct(list(error_code))) FROM log
        WHERE log.batch_id = r.batch_id AND log.row_index = r.row_index AND rule_type = 'strong'),
       next_id, date_diff('day', r.came::DATE, next_came::DATE)
FROM r LEFT JOIN later l ON l.batch_id = r.batch_id AND l.row_index = r.row_index AND l.k = 1
"""
