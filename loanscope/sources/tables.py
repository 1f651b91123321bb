"""Readers and writers for the stored lending tables and landed batches.

Stored tables are Parquet files (or folders) named after the table inside a base
folder.  Every reader applies the declared schema, so pruning and filter
pushdown reach the scan and a drifted type fails early.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope import schemas
from loanscope.functions.columns import is_absent

# Defaults the declared schema gives to columns a source may omit.
DEFAULTS = {
    "repayment_schedule": {
        "loan_overdue_flag": False,
        "installment_overdue_flag": False,
        "installment_settled_flag": False,
        "paid_principal": 0,
        "paid_interest": 0,
        "overdue_days": 0,
        "overdue_interest_due": 0,
        "overdue_interest_paid": 0,
    },
    "repayment_transactions": {"repayment_overdue_interest": 0},
    "accounting_entries": {"debit_amount": 0, "credit_amount": 0},
}


# How records are written and read as CSV: quotes are doubled, values keep their
# white space, and a quoted value may hold commas, quotes and line breaks.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema.

    ``fmt="csv"`` reads a headed CSV folder ``<base>/<name>`` (as written by
    :func:`write_table`), parsing dates and numbers into the declared types.
    """
    schema = schemas.STORED_TABLES[name]
    if fmt == "csv":
        return (spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True)
                .option("dateFormat", "yyyy-MM-dd").csv(f"{base.rstrip('/')}/{name}"))
    return spark.read.schema(schema).parquet(table_path(base, name))


class Tables:
    """Lazy handles on the stored tables of one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STORED_TABLES:
            df = read_table(self.spark, self.base, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def loans(self) -> DataFrame:
        return self.loan_transactions

    @cached_property
    def payments(self) -> DataFrame:
        return self.repayment_transactions

    @cached_property
    def schedule(self) -> DataFrame:
        return self.repayment_schedule

    @cached_property
    def entries(self) -> DataFrame:
        return self.accounting_entries

    @cached_property
    def transfers(self) -> DataFrame:
        return self.loan_transfers

    @cached_property
    def terms(self) -> DataFrame:
        return self.transfer_terms

    @cached_property
    def accounts(self) -> DataFrame:
        return self.chart_of_accounts

    @cached_property
    def incoming(self) -> DataFrame:
        return self.incoming_loans


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", whole: bool = False, gather: bool = False) -> None:
    """Overwrite a table.  With ``partition_by`` only the partitions present in
    ``df`` are replaced, so rerunning one batch or month replaces just its output;
    ``whole`` replaces all partitions, also those that ``df`` no longer fills.

    ``gather`` first brings the rows of a partition together, in shares of bounded size.
    Otherwise every task sorts all its rows and writes a file into each partition it has
    rows for, which takes long when many tasks write to many partitions."""
    if gather and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_FORMAT, quoteAll=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if whole else "dynamic")
    writer.save(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   whole: bool = False) -> DataFrame:
    """Write ``df`` with :func:`write_table` and read it back with its own schema
    (so an output with no rows still reads as an empty table)."""
    write_table(df, path, partition_by, whole=whole)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, key: str, covered: DataFrame) -> DataFrame:
    """Overwrite the partitions of a table whose ``key`` occurs in ``covered``.

    A covered partition that ``df`` no longer fills becomes empty; partitions
    that are not covered stay.  Returns the whole table.  Only the keys of
    partitions that become empty reach the Spark driver.
    """
    spark = df.sparkSession
    emptied = covered.select(key).distinct().join(df.select(key).distinct(), key, "left_anti")
    try:
        stored = spark.read.schema(df.schema).parquet(path).select(key).distinct()
        emptied = emptied.join(stored, key, "left_semi")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # One empty partition lets any reader find the columns of a table without rows.
        emptied = emptied.limit(1)
    keys = [row[0] for row in emptied.collect()]
    write_table(df, path, [key])
    nothing = spark.createDataFrame([], df.drop(key).schema)
    for value in keys:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        write_table(nothing, f"{path}/{key}={folder}")
    return spark.read.schema(df.schema).parquet(path)


def read_incoming_csv(spark: SparkSession, path: str | list[str],
                      batch_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """Read headed CSV batch files as landed, every field as unchanged text.

    Empty fields and NA tokens are null.  ``row_index`` is the 0-based position of a
    record in its file, whatever line breaks its values hold, and ``batch_id`` the number
    that ``batch_pattern`` finds in the file's path; ``ingested_at`` is the file's
    modification time.  One task reads a whole file, as only its start tells whether a
    line break is inside a value; where lines end with CR LF, such a break in a value
    is read as LF.  A header that differs from the declared fields raises
    an error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in schemas.LOAN_FIELDS])
    raw = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, enforceSchema=False).csv(path).select(
        *[F.when(~is_absent(c) & (F.col(c) != ""), F.col(c)).alias(c) for c in schemas.LOAN_FIELDS],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("_position"),
    )
    # One row per file: the planner broadcasts it when it is small.
    starts = raw.groupBy("_file").agg(F.min("_position").alias("_start"))
    return raw.join(starts, "_file").select(
        F.regexp_extract(F.url_decode("_file"), batch_pattern, 1).cast("long").alias("batch_id"),
        (F.col("_position") - F.col("_start")).alias("row_index"), *schemas.LOAN_FIELDS, "ingested_at")


def _castable(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The value cast to ``dtype`` and a flag that is true when a non-null value
    cannot be represented in it."""
    cast = value.try_cast(dtype)
    return cast, value.isNotNull() & cast.isNull()


def conform_tagged(df: DataFrame, table: str) -> DataFrame:
    """``df`` cast to the declared columns of ``table``, every row tagged.

    Absent columns take their declared default (or null), extra columns are
    dropped.  ``failed_columns`` lists the columns whose non-null value
    cannot be represented in the declared type, ``status`` is 'conformed' or
    'quarantined', and ``raw`` keeps the original values (as text) of
    quarantined rows.
    """
    schema = schemas.CORE_TABLES[table]
    defaults = DEFAULTS.get(table, {})
    present = set(df.columns)
    cols, failures = [], []
    source_types = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if source_types.get(f.name) == f.dataType:
            # Already in the declared type: nothing to cast, nothing can fail.
            cast = F.col(f.name)
        elif f.name in present:
            cast, bad = _castable(F.col(f.name), f.dataType)
            failures.append(F.when(bad, F.lit(f.name)))
        else:
            cast = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(cast.alias(f.name))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    raw = F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])
    ok = F.size(failed) == 0 if failures else F.lit(True)
    return df.select(
        *cols, failed.alias("failed_columns"),
        F.when(ok, F.lit("conformed")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(~ok, raw).alias("raw"),
    )


def conform(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to the declared columns of ``table``: the conformed rows and
    the quarantined ones (original values plus ``failed_columns``)."""
    tagged = conform_tagged(df, table)
    declared = [f.name for f in schemas.CORE_TABLES[table].fields]
    conformed = tagged.filter(F.col("status") == "conformed").select(*declared)
    quarantined = tagged.filter(F.col("status") == "quarantined").select(
        "raw.*", "failed_columns")
    return conformed, quarantined


def _sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision}, {dtype.scale})"
    return {T.StringType: "VARCHAR", T.DateType: "DATE", T.IntegerType: "INTEGER",
            T.BooleanType: "BOOLEAN", T.LongType: "BIGINT"}[type(dtype)]


def _conform_sql() -> str:
    parts = []
    for table, schema in schemas.CORE_TABLES.items():
        ok = " AND ".join(f"({f.name} IS NULL OR TRY_CAST({f.name} AS {_sql_type(f.dataType)}) "
                          "IS NOT NULL)" for f in schema.fields)
        parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE {ok}) AS rows_conformed, "
                     f"count(*) FILTER (WHERE NOT ({ok})) AS rows_quarantined FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Equivalent SQL (DuckDB dialect) of the conform job's counts.
CONFORM_CORE_TABLES_SQL = _conform_sql()
