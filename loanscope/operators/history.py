"""Merging accepted incoming loans into the stored loan book.

Later batches are checked against the loan book, so accepted records must be
loaded into it.  Stored rows are never changed; each accepted disbursement id
that is not stored yet is added once, from its earliest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.functions.columns import NUMBER_PATTERN
from loanscope.operators.gate import GATE_SQL_CTES, SQL_NUMBER, SQL_WS

BOOK_COLUMNS = schemas.LOAN_FIELDS


def _number(c: str, dtype) -> F.Column:
    core = F.regexp_extract(F.col(c), NUMBER_PATTERN, 1)
    return F.when(F.col(c).rlike(NUMBER_PATTERN), core.try_cast(dtype))


def cast_to_book(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted records in the loan schema, after the columns ``keep``; unparseable values become null."""
    date = "yyyy-MM-dd"
    return accepted.select(
        *(keep or []),
        "loan_id", "disbursement_id", "customer_id", "source_system",
        F.try_to_date(F.col("transaction_date"), date).alias("transaction_date"),
        F.try_to_date(F.col("accounting_date"), date).alias("accounting_date"),
        _number("disbursement_amount", schemas.MONEY).alias("disbursement_amount"),
        _number("interest_rate", schemas.RATE).alias("interest_rate"),
        _number("term_months", "int").alias("term_months"),
        "loan_status", "region",
    )


def merge_accepted(loans: DataFrame, accepted: DataFrame, batch_firsts: DataFrame) -> DataFrame:
    """The new loan book: distinct stored rows plus, for each accepted id not
    stored yet, the accepted row of its earliest batch (first arrival, then
    batch_id, then row_index).

    ``batch_firsts`` has ``batch_id`` and ``_first`` (the batch's first
    arrival time).  Choosing the earliest row is an aggregation by id, not a
    window, so a heavily repeated id never gathers its rows in one task.
    """
    stored = loans.select(*BOOK_COLUMNS).distinct()
    ranked = accepted.join(batch_firsts, "batch_id").select(
        "disbursement_id",
        F.struct("_first", "batch_id", "row_index").alias("_order"),
        F.struct(*[F.col(c) for c in BOOK_COLUMNS]).alias("_row"),
    )
    earliest = ranked.groupBy("disbursement_id").agg(F.min_by("_row", "_order").alias("_row")) \
        .select("_row.*")
    new = cast_to_book(earliest).join(
        loans.select("disbursement_id").filter(F.col("disbursement_id").isNotNull()).distinct(),
        "disbursement_id", "left_anti").select(*BOOK_COLUMNS)
    return stored.unionByName(new)


def _history_sql() -> str:
    def number(c: str, dtype: str) -> str:
        return (f"CASE WHEN regexp_full_match({c}, '{SQL_NUMBER}') THEN "
                f"TRY_CAST(regexp_extract({c}, '^{SQL_NUMBER}$', 1) AS {dtype}) END")

    def date(c: str) -> str:
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({c} AS DATE) END")

    integer = (f"CASE WHEN regexp_full_match(term_months, '{SQL_WS}*[+-]?[0-9]+{SQL_WS}*') "
               f"THEN TRY_CAST(regexp_extract(term_months, '[+-]?[0-9]+') AS INTEGER) END")
    return GATE_SQL_CTES + f"""
, firsts AS (SELECT batch_id, min(ingested_at) AS f FROM incoming_loans GROUP BY batch_id),
earliest AS (
  SELECT DISTINCT ON (disbursement_id) lab.*
  FROM lab JOIN firsts USING (batch_id) WHERE NOT has_strong
  ORDER BY disbursement_id, f, batch_id, row_index
)
SELECT DISTINCT loan_id, disbursement_id, customer_id, source_system, transaction_date,
       accounting_date, disbursement_amount, interest_rate, term_months, loan_status, region
FROM loan_transactions
UNION ALL
SELECT loan_id, disbursement_id, customer_id, source_system, {date('transaction_date')},
       {date('accounting_date')}, {number('disbursement_amount', 'DECIMAL(15, 2)')},
       {number('interest_rate', 'DECIMAL(6, 4)')}, {integer}, loan_status, region
FROM earliest
WHERE disbursement_id NOT IN (SELECT disbursement_id FROM loan_transactions
                              WHERE disbursement_id IS NOT NULL)
"""


LOAD_ACCEPTED_INTO_HISTORY_SQL = _history_sql()
