"""Validation gate for landed loan batches.

Every landed record is checked against blocking ("strong") and warning ("soft")
rules.  Rules never short-circuit, so one record can collect several errors.
A record with any strong error is rejected; a soft warning alone still lets it
through.

The row rules are one projection that builds an array of error structs.  The
two set rules (an id repeated inside its batch, an id already in the loan book)
are computed by aggregating ids rather than windowing rows, so a hot id such as
a placeholder value never lands all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.functions.columns import (
    DISBURSEMENT_ID_PATTERN,
    NA_TOKENS,
    is_absent,
    is_missing,
    parse_number,
)
from loanscope.policy import DEFAULT, Policy

STRONG, SOFT = "strong", "soft"

REQUIRED_FIELDS = [c for c in schemas.LOAN_FIELDS if c != "region"]
OPTIONAL_FIELDS = ["region"]
ROW_KEY = ["batch_id", "row_index"]

# Error messages of the gate, by error code.
MESSAGES = {
    "MISSING_REQUIRED_FIELD": "{field} is required but missing.",
    "INVALID_AMOUNT": "disbursement_amount must be greater than 0.",
    "INVALID_AMOUNT_TYPE": "{field} must be numeric.",
    "INVALID_INTEREST_RATE": "interest_rate must be greater than 0 and no more than 36%.",
    "INVALID_INTEREST_RATE_TYPE": "{field} must be numeric.",
    "INVALID_DISBURSEMENT_ID_FORMAT": "disbursement_id must follow format DISBYYYYMMDDNNNNNN.",
    "DUPLICATE_IN_BATCH": "disbursement_id is duplicated within the incoming batch.",
    "DUPLICATE_WITH_HISTORY": "disbursement_id already exists in historical/core data.",
    "MISSING_OPTIONAL_FIELD": "{field} is missing but record can still be accepted.",
}

ERROR_LOG_COLUMNS = [
    "batch_id", "row_index", "loan_id", "disbursement_id",
    "rule_type", "field", "error_code", "error_message",
]


def _error(cond: Column, rule_type: str, field: str, code: str) -> Column:
    return F.when(cond, F.struct(
        F.lit(rule_type).alias("rule_type"),
        F.lit(field).alias("field"),
        F.lit(code).alias("error_code"),
        F.lit(MESSAGES[code].format(field=field)).alias("error_message"),
    ))


def row_rule_errors(policy: Policy = DEFAULT) -> list[Column]:
    """The per-record rules, in reporting order, as nullable error structs."""
    amount = F.col("disbursement_amount")
    rate = F.col("interest_rate")
    ident = F.col("disbursement_id")
    amount_num, rate_num = parse_number(amount), parse_number(rate)
    errors = [
        _error(is_missing(c), STRONG, c, "MISSING_REQUIRED_FIELD") for c in REQUIRED_FIELDS
    ]
    errors += [
        _error(amount_num <= 0, STRONG, "disbursement_amount", "INVALID_AMOUNT"),
        _error(~is_absent(amount) & amount_num.isNull(), STRONG,
               "disbursement_amount", "INVALID_AMOUNT_TYPE"),
        _error((rate_num <= 0) | (rate_num > policy.rate_cap), STRONG,
               "interest_rate", "INVALID_INTEREST_RATE"),
        _error(~is_absent(rate) & rate_num.isNull(), STRONG,
               "interest_rate", "INVALID_INTEREST_RATE_TYPE"),
        _error(~is_absent(ident) & ~ident.rlike(DISBURSEMENT_ID_PATTERN), STRONG,
               "disbursement_id", "INVALID_DISBURSEMENT_ID_FORMAT"),
    ]
    errors += [
        _error(is_missing(c), SOFT, c, "MISSING_OPTIONAL_FIELD") for c in OPTIONAL_FIELDS
    ]
    return errors


def distinct_landed(incoming: DataFrame) -> DataFrame:
    """One row per (batch_id, row_index): a record landed twice counts once."""
    return incoming.dropDuplicates(ROW_KEY)


def id_flags(rows: DataFrame, history_ids: DataFrame) -> DataFrame:
    """Per (batch_id, disbursement_id) with a usable id: whether it repeats in
    its batch and whether it is already in the history.

    ``history_ids`` has one column, ``disbursement_id``.  The history is joined
    to the distinct landed ids, never to the landed rows themselves.
    """
    ids = (
        rows.filter(~is_missing("disbursement_id"))
        .groupBy("batch_id", "disbursement_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    known = history_ids.filter(F.col("disbursement_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return ids.join(known, "disbursement_id", "left").select(
        "batch_id", "disbursement_id",
        (F.col("_copies") > 1).alias("_dup_in_batch"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("_dup_history"),
    )


def label(incoming: DataFrame, history_ids: DataFrame, policy: Policy = DEFAULT,
          dedupe: bool = True) -> DataFrame:
    """Landed rows with their ``errors`` array and verdict columns.

    Output: ``batch_id``, ``row_index``, the eleven loan fields as landed,
    ``ingested_at`` (if present), ``errors`` (array of rule_type, field,
    error_code, error_message), ``has_strong`` and ``has_soft_warning``.
    """
    rows = distinct_landed(incoming) if dedupe else incoming
    flags = id_flags(rows, history_ids)
    return with_errors(_join_usable(rows, flags, ["batch_id", "disbursement_id"]), policy)


def _join_usable(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``other`` to the rows that have a usable id; rows whose id is
    missing (null, blank or a placeholder token, possibly a large share of a
    feed) skip the join, so they never pile up on one join key."""
    usable = ~is_missing("disbursement_id")
    extra = [f for f in other.schema.fields if f.name not in keys]
    skipped = rows.filter(~usable).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return rows.filter(usable).join(other, keys, "left").unionByName(skipped)


def with_errors(flagged: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Build the errors array from the row rules and the ``_dup_in_batch`` and
    ``_dup_history`` flags, then the verdict columns."""
    set_errors = [
        _error(F.coalesce(F.col("_dup_in_batch"), F.lit(False)), STRONG,
               "disbursement_id", "DUPLICATE_IN_BATCH"),
        _error(F.coalesce(F.col("_dup_history"), F.lit(False)), STRONG,
               "disbursement_id", "DUPLICATE_WITH_HISTORY"),
    ]
    errors = F.array_compact(F.array(*row_rule_errors(policy), *set_errors))
    extra = ["ingested_at"] if "ingested_at" in flagged.columns else []
    return flagged.select(*ROW_KEY, *schemas.LOAN_FIELDS, *extra, errors.alias("errors")) \
        .withColumn("has_strong", F.exists("errors", lambda e: e["rule_type"] == STRONG)) \
        .withColumn("has_soft_warning", F.exists("errors", lambda e: e["rule_type"] == SOFT))


def batch_duplicate_flags(rows: DataFrame) -> DataFrame:
    """Per (batch_id, disbursement_id) with a usable id: whether it repeats."""
    return (
        rows.filter(~is_missing("disbursement_id"))
        .groupBy("batch_id", "disbursement_id")
        .agg((F.count(F.lit(1)) > 1).alias("_dup_in_batch"))
    )


def locally_clean(flagged: DataFrame, policy: Policy = DEFAULT) -> Column:
    """True when a row passes every strong rule that looks only at its own batch."""
    strong_row_rules = F.exists(
        F.array_compact(F.array(*row_rule_errors(policy))),
        lambda e: e["rule_type"] == STRONG)
    return ~strong_row_rules & ~F.coalesce(F.col("_dup_in_batch"), F.lit(False))


def batch_arrivals(rows: DataFrame) -> DataFrame:
    """When each batch first arrived: ``batch_id`` and ``_first``."""
    return rows.groupBy("batch_id").agg(F.min("ingested_at").alias("_first"))


def label_in_arrival_order(rows: DataFrame, history_ids: DataFrame, policy: Policy = DEFAULT,
                           arrivals: DataFrame | None = None) -> DataFrame:
    """Label rows of many batches as if the batches were validated one after
    another in arrival order, each adding its accepted ids to the history.

    Batches are ordered by first ``ingested_at``, then ``batch_id``.  An id
    already in ``history_ids`` is always a history duplicate; otherwise only
    its first locally clean occurrence (in that order) is accepted, since a
    row with a batch-local strong error is rejected whatever the history, and
    a row whose batch repeats its id is rejected too.  This makes the
    sequential rule a join against each id's first clean batch instead of a
    loop over batches.  ``arrivals`` (see :func:`batch_arrivals`) is needed when
    ``rows`` does not hold all rows of each batch.
    """
    order = batch_arrivals(rows) if arrivals is None else arrivals
    flagged = (
        _join_usable(rows, batch_duplicate_flags(rows), ["batch_id", "disbursement_id"])
        .join(order, "batch_id")
        .withColumn("_order", F.struct("_first", "batch_id"))
    )
    clean = (
        flagged.filter(locally_clean(flagged, policy) & ~is_missing("disbursement_id"))
        .groupBy("disbursement_id").agg(F.min("_order").alias("_first_clean"))
    )
    known = history_ids.filter(F.col("disbursement_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    usable = ~is_missing("disbursement_id")
    out = (
        _join_usable(_join_usable(flagged, clean, ["disbursement_id"]), known,
                     ["disbursement_id"])
        .withColumn("_dup_history", usable & (
            F.coalesce(F.col("_known"), F.lit(False))
            | F.coalesce(F.col("_first_clean") < F.col("_order"), F.lit(False))))
    )
    return with_errors(out, policy)


def labelled_batch(labelled: DataFrame) -> DataFrame:
    """Every distinct landed row with ``validation_status`` and ``has_soft_warning``."""
    status = F.when(F.col("has_strong"), "rejected").otherwise("accepted")
    return labelled.select(*ROW_KEY, *schemas.LOAN_FIELDS,
                           status.alias("validation_status"), "has_soft_warning")


def error_log(labelled: DataFrame) -> DataFrame:
    """One row per (record, field, error code)."""
    return labelled.select(
        *ROW_KEY, "loan_id", "disbursement_id", F.inline("errors"),
    ).select(*ERROR_LOG_COLUMNS)


def accepted(labelled: DataFrame) -> DataFrame:
    """Rows with no strong error, marked accepted, with the soft-warning flag."""
    return labelled.filter(~F.col("has_strong")).select(
        *ROW_KEY, *schemas.LOAN_FIELDS,
        F.lit("accepted").alias("validation_status"), "has_soft_warning",
    )


def rejected(labelled: DataFrame) -> DataFrame:
    """Rows with at least one strong error, marked rejected."""
    return labelled.filter(F.col("has_strong")).select(
        *ROW_KEY, *schemas.LOAN_FIELDS, F.lit("rejected").alias("validation_status"),
    )


def history_ids_of(loans: DataFrame) -> DataFrame:
    return loans.select("disbursement_id")


# Equivalent SQL (DuckDB dialect) of the gate, over ``incoming_loans`` and
# ``loan_transactions`` registered under their own names.  ``GATE_SQL_CTES``
# defines ``landed`` (one row per batch_id, row_index), ``log`` (the error
# log) and ``lab`` (landed rows with ``has_strong`` and ``has_soft_warning``).
SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\p{Z}]"
SQL_NUMBER = rf"{SQL_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){SQL_WS}*"
_SQL_TOKENS = ", ".join(f"'{t}'" for t in NA_TOKENS)


def sql_absent(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_SQL_TOKENS}))"


def sql_missing(c: str) -> str:
    return f"({sql_absent(c)} OR regexp_full_match({c}, '{SQL_WS}*'))"


def _sql_number(c: str) -> str:
    value = f"TRY_CAST(regexp_extract({c}, '^{SQL_NUMBER}$', 1) AS DOUBLE)"
    return (f"(CASE WHEN NOT {sql_absent(c)} AND regexp_full_match({c}, '{SQL_NUMBER}')"
            f" AND isfinite({value}) THEN {value} END)")


def _sql_rule(rule: str, field: str, code: str, cond: str, source: str = "landed") -> str:
    message = MESSAGES[code].format(field=field)
    return (f"SELECT batch_id, row_index, loan_id, disbursement_id, '{rule}' AS rule_type, "
            f"'{field}' AS field, '{code}' AS error_code, '{message}' AS error_message "
            f"FROM {source} WHERE {cond}")


_SQL_RULES = [
    *[_sql_rule("strong", c, "MISSING_REQUIRED_FIELD", sql_missing(c)) for c in REQUIRED_FIELDS],
    _sql_rule("strong", "disbursement_amount", "INVALID_AMOUNT",
              f"{_sql_number('disbursement_amount')} <= 0"),
    _sql_rule("strong", "disbursement_amount", "INVALID_AMOUNT_TYPE",
              f"NOT {sql_absent('disbursement_amount')} "
              f"AND {_sql_number('disbursement_amount')} IS NULL"),
    _sql_rule("strong", "interest_rate", "INVALID_INTEREST_RATE",
              f"({_sql_number('interest_rate')} <= 0 OR {_sql_number('interest_rate')} > 0.36)"),
    _sql_rule("strong", "interest_rate", "INVALID_INTEREST_RATE_TYPE",
              f"NOT {sql_absent('interest_rate')} AND {_sql_number('interest_rate')} IS NULL"),
    _sql_rule("strong", "disbursement_id", "INVALID_DISBURSEMENT_ID_FORMAT",
              f"NOT {sql_absent('disbursement_id')} "
              "AND NOT regexp_full_match(disbursement_id, 'DISB[0-9]{14}')"),
    _sql_rule("strong", "disbursement_id", "DUPLICATE_IN_BATCH", "copies > 1", "landed_ids"),
    _sql_rule("strong", "disbursement_id", "DUPLICATE_WITH_HISTORY",
              f"NOT {sql_missing('disbursement_id')} AND disbursement_id IN "
              "(SELECT disbursement_id FROM loan_transactions)"),
    _sql_rule("soft", "region", "MISSING_OPTIONAL_FIELD", sql_missing("region")),
]

GATE_SQL_CTES = f"""
WITH landed AS (
  SELECT DISTINCT ON (batch_id, row_index) * FROM incoming_loans
),
landed_ids AS (
  SELECT l.*, c.copies FROM landed l JOIN (
    SELECT batch_id, disbursement_id, count(*) AS copies FROM landed
    WHERE NOT {sql_missing('disbursement_id')} GROUP BY batch_id, disbursement_id
  ) c USING (batch_id, disbursement_id)
),
log AS (
  {(chr(10) + '  UNION ALL ').join(_SQL_RULES)}
),
lab AS (
  SELECT l.*,
         coalesce(s.strong, false) AS has_strong, coalesce(s.soft, false) AS has_soft_warning
  FROM landed l LEFT JOIN (
    SELECT batch_id, row_index, bool_or(rule_type = 'strong') AS strong,
           bool_or(rule_type = 'soft') AS soft
    FROM log GROUP BY batch_id, row_index
  ) s USING (batch_id, row_index)
)
"""

_SQL_FIELDS = ", ".join(schemas.LOAN_FIELDS)

VALIDATION_ERROR_LOG_SQL = GATE_SQL_CTES + f"""
SELECT {", ".join(ERROR_LOG_COLUMNS)} FROM log
"""

ACCEPTED_LOANS_SQL = GATE_SQL_CTES + f"""
SELECT batch_id, row_index, {_SQL_FIELDS}, 'accepted' AS validation_status, has_soft_warning
FROM lab WHERE NOT has_strong
"""

REJECTED_LOANS_SQL = GATE_SQL_CTES + f"""
SELECT batch_id, row_index, {_SQL_FIELDS}, 'rejected' AS validation_status
FROM lab WHERE has_strong
"""

VALIDATE_INCOMING_BATCHES_SQL = GATE_SQL_CTES + f"""
SELECT batch_id, row_index, {_SQL_FIELDS},
       CASE WHEN has_strong THEN 'rejected' ELSE 'accepted' END AS validation_status,
       has_soft_warning
FROM lab
"""

# The error log when batches are validated one after another in arrival order
# (first ingested_at, then batch_id) and accepted ids join the history.
_SQL_LOCAL_RULES = [r for r in _SQL_RULES if "DUPLICATE_WITH_HISTORY" not in r]
_SQL_ARRIVAL_HISTORY = _sql_rule(
    "strong", "disbursement_id", "DUPLICATE_WITH_HISTORY",
    f"NOT {sql_missing('disbursement_id')} AND (disbursement_id IN "
    "(SELECT disbursement_id FROM loan_transactions) OR first_clean < batch_rank)",
    "ranked")

STREAM_VALIDATE_INCOMING_SQL = GATE_SQL_CTES.replace("log AS (", "all_rules AS (", 1) + f"""
, local_log AS (
  {(chr(10) + '  UNION ALL ').join(_SQL_LOCAL_RULES)}
),
order_of AS (
  SELECT batch_id, dense_rank() OVER (ORDER BY min(ingested_at), batch_id) AS batch_rank
  FROM landed GROUP BY batch_id
),
clean AS (
  SELECT l.disbursement_id, min(o.batch_rank) AS first_clean
  FROM landed l JOIN order_of o USING (batch_id)
  WHERE NOT {sql_missing('l.disbursement_id')} AND NOT EXISTS (
    SELECT 1 FROM local_log g WHERE g.batch_id = l.batch_id AND g.row_index = l.row_index
      AND g.rule_type = 'strong')
  GROUP BY l.disbursement_id
),
ranked AS (
  SELECT l.*, o.batch_rank, c.first_clean
  FROM landed l JOIN order_of o USING (batch_id) LEFT JOIN clean c USING (disbursement_id)
)
SELECT {", ".join(ERROR_LOG_COLUMNS)} FROM local_log
UNION ALL
{_SQL_ARRIVAL_HISTORY}
"""
