"""Table-constraint audits.

Files on a cluster enforce no constraints, so each declared constraint kind
(not null, primary and unique keys, foreign keys, ranges, domains, shapes)
becomes a job that lists the rows breaking it as (table_name,
constraint_name, row_key).  Each table is scanned once per constraint kind:
all of a table's checks of one kind are evaluated in one projection whose
failures are exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope import schemas
from loanscope.policy import DEFAULT, Policy

OUT = ["table_name", "constraint_name", "row_key"]


def row_key(table: str) -> Column:
    """The natural key of a row as text; composite parts joined by '|', null
    when any part is null."""
    parts = [F.col(c).cast("string") for c in schemas.ROW_KEYS[table]]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("|"), p)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _failures(df: DataFrame, table: str, checks: list[tuple[str, Column]],
              value: dict[str, Column] | None = None) -> DataFrame:
    """Explode the failing checks of each row into one row per failure."""
    items = []
    for name, failed in checks:
        fields = [F.lit(name).alias("constraint_name")]
        if value is not None:
            fields.append(value[name].cast("string").alias("value"))
        items.append(F.when(failed, F.struct(*fields)))
    return df.select(
        F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
        F.inline(F.array_compact(F.array(*items))),
    )


def constraint_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in columns declared NOT NULL, one row per (row, column)."""
    frames = []
    for table, schema in schemas.CORE_TABLES.items():
        nullable = schemas.NULLABLE.get(table, set())
        checks = [(f"not_null_{f.name}", F.col(f.name).isNull())
                  for f in schema.fields if f.name not in nullable]
        frames.append(_failures(tables[table], table, checks).select(*OUT))
    return _union(frames)


# Declared primary and unique keys: (table, constraint name, key columns).
UNIQUE_KEYS = [
    ("loan_transactions", "pk_disbursement_id", ["disbursement_id"]),
    ("loan_transactions", "uq_loan_id", ["loan_id"]),
    ("repayment_schedule", "pk_loan_id_installment_no", ["loan_id", "installment_no"]),
    ("repayment_transactions", "pk_repayment_transaction_id", ["repayment_transaction_id"]),
    ("accounting_entries", "pk_entry_id", ["entry_id"]),
    ("loan_transfers", "pk_transfer_id", ["transfer_id"]),
    ("loan_transfers", "uq_loan_id", ["loan_id"]),
]


def constraint_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows (null key values are skipped)."""
    frames = []
    for table, name, cols in UNIQUE_KEYS:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        frames.append(
            tables[table].filter(not_null).groupBy(key.alias("row_key"))
            .agg(F.count(F.lit(1)).alias("occurrence_count"))
            .filter(F.col("occurrence_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                    "row_key", "occurrence_count")
        )
    return _union(frames)


CHILD_TABLES = ["repayment_schedule", "repayment_transactions", "accounting_entries",
                "loan_transfers"]


def constraint_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null loan_id is not in the loan book."""
    loans = tables["loan_transactions"].select("loan_id").filter(
        F.col("loan_id").isNotNull()).distinct()
    frames = []
    for table in CHILD_TABLES:
        child = tables[table].filter(F.col("loan_id").isNotNull())
        frames.append(
            child.join(loans, "loan_id", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit("fk_loan_id").alias("constraint_name"),
                row_key(table).alias("row_key"), "loan_id")
        )
    return _union(frames)


def range_checks(policy: Policy = DEFAULT) -> dict[str, list[tuple[str, Column]]]:
    """Declared numeric checks per table, as (column, passing predicate)."""
    c = F.col

    def nonneg(name: str) -> tuple[str, Column]:
        return name, c(name) >= 0

    def positive(name: str) -> tuple[str, Column]:
        return name, c(name) > 0

    return {
        "loan_transactions": [
            positive("disbursement_amount"), positive("term_months"),
            ("interest_rate", (c("interest_rate") > 0) & (c("interest_rate") <= policy.rate_cap)),
        ],
        "repayment_schedule": [nonneg(n) for n in [
            "due_principal", "paid_principal", "due_interest", "paid_interest",
            "overdue_days", "overdue_interest_due", "overdue_interest_paid"]],
        "repayment_transactions": [
            positive("repayment_total_amount"), nonneg("repayment_principal"),
            nonneg("repayment_interest"), nonneg("repayment_overdue_interest"),
        ],
        "accounting_entries": [nonneg("debit_amount"), nonneg("credit_amount")],
        "loan_transfers": [
            positive("face_value"), positive("transfer_price"),
            ("discount_rate", (c("discount_rate") >= 0) & (c("discount_rate") < 1)),
        ],
    }


def constraint_range(tables: dict[str, DataFrame], policy: Policy = DEFAULT) -> DataFrame:
    """Numeric values outside their declared ranges; a null passes."""
    frames = []
    for table, checks in range_checks(policy).items():
        failing = [(f"chk_{col}", ~F.coalesce(ok, F.lit(True))) for col, ok in checks]
        frames.append(_failures(tables[table], table, failing).select(*OUT))
    return _union(frames)


def constraint_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """Enumerated columns holding values outside their domain, with the value."""
    frames = []
    for table, domains in schemas.DOMAINS.items():
        checks = [(f"chk_{col}", F.col(col).isNotNull() & ~F.col(col).isin(values))
                  for col, values in domains.items()]
        value = {f"chk_{col}": F.col(col) for col in domains}
        frames.append(_failures(tables[table], table, checks, value).select(*OUT, "value"))
    return _union(frames)


def constraint_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """The disbursement id pattern (DISB plus any 14 characters) and declared
    string lengths in characters; a null passes."""
    frames = []
    for table, lengths in schemas.STRING_LENGTHS.items():
        checks = []
        if table == "loan_transactions":
            ident = F.col("disbursement_id")
            checks.append(("chk_disbursement_id_format",
                           ident.isNotNull() & ~ident.like("DISB______________")))
        checks += [(f"len_{col}", F.char_length(col) > n) for col, n in lengths.items()]
        frames.append(_failures(tables[table], table, checks).select(*OUT))
    return _union(frames)


# Equivalent SQL (DuckDB dialect) of the constraint audits, generated from the
# same declarations, over the core tables registered under their own names.
def _sql_concat(cols: list[str]) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def _sql_key(table: str) -> str:
    return _sql_concat(schemas.ROW_KEYS[table])


def _sql_failures(checks: dict[str, list[tuple[str, str]]], value: bool = False) -> str:
    selects = []
    for table, items in checks.items():
        for name, failed in items:
            extra = f", CAST({name.removeprefix('chk_')} AS VARCHAR) AS value" if value else ""
            selects.append(f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, "
                           f"{_sql_key(table)} AS row_key{extra} FROM {table} WHERE {failed}")
    return "\nUNION ALL\n".join(selects)


CONSTRAINT_NOT_NULL_SQL = _sql_failures({
    table: [(f"not_null_{f.name}", f"{f.name} IS NULL") for f in schema.fields
            if f.name not in schemas.NULLABLE.get(table, set())]
    for table, schema in schemas.CORE_TABLES.items()})

CONSTRAINT_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, "
    f"{_sql_concat(cols)} AS row_key, count(*) AS occurrence_count FROM {table} WHERE "
    f"{' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY ALL HAVING count(*) > 1"
    for table, name, cols in UNIQUE_KEYS)

CONSTRAINT_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, 'fk_loan_id' AS constraint_name, {_sql_key(table)} AS row_key, "
    f"loan_id FROM {table} WHERE loan_id IS NOT NULL AND loan_id NOT IN "
    "(SELECT loan_id FROM loan_transactions WHERE loan_id IS NOT NULL)"
    for table in CHILD_TABLES)

_SQL_RANGES = {
    "loan_transactions": [("disbursement_amount", "> 0"), ("term_months", "> 0"),
                          ("interest_rate", "> 0 AND interest_rate <= 0.36")],
    "repayment_schedule": [(c, ">= 0") for c in [
        "due_principal", "paid_principal", "due_interest", "paid_interest", "overdue_days",
        "overdue_interest_due", "overdue_interest_paid"]],
    "repayment_transactions": [("repayment_total_amount", "> 0"), ("repayment_principal", ">= 0"),
                               ("repayment_interest", ">= 0"),
                               ("repayment_overdue_interest", ">= 0")],
    "accounting_entries": [("debit_amount", ">= 0"), ("credit_amount", ">= 0")],
    "loan_transfers": [("face_value", "> 0"), ("transfer_price", "> 0"),
                       ("discount_rate", ">= 0 AND discount_rate < 1")],
}

CONSTRAINT_RANGE_SQL = _sql_failures({
    table: [(f"chk_{c}", f"NOT coalesce({c} {cond}, true)") for c, cond in items]
    for table, items in _SQL_RANGES.items()})

CONSTRAINT_DOMAIN_SQL = _sql_failures({
    table: [(f"chk_{c}", f"{c} IS NOT NULL AND {c} NOT IN "
             f"({', '.join(repr(v) for v in values)})") for c, values in domains.items()]
    for table, domains in schemas.DOMAINS.items()}, value=True)

CONSTRAINT_SHAPE_SQL = _sql_failures({
    table: ([("chk_disbursement_id_format",
              "disbursement_id IS NOT NULL AND disbursement_id NOT LIKE 'DISB______________'")]
            if table == "loan_transactions" else [])
    + [(f"len_{c}", f"length({c}) > {n}") for c, n in lengths.items()]
    for table, lengths in schemas.STRING_LENGTHS.items()})
