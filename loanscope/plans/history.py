"""Loading accepted incoming loans into the loan book, restartably."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope import schemas
from loanscope.operators import gate, history
from loanscope.session import new_work_dir
from loanscope.sources.tables import Tables, write_table

BOOK_SCHEMA = T.StructType(
    [f for f in schemas.LOAN_TRANSACTIONS.fields if f.name in history.BOOK_COLUMNS]
    + [T.StructField("run", T.LongType())])
LOADED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                              T.StructField("run", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_history_load(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Merge accepted rows of batches not loaded yet into the loan book.

    Each run writes a new version of the book (``out/book/run=<n>``) and the
    ids of the batches it loaded (``out/loaded_batches/run=<n>``); the next run
    starts from the latest book and skips loaded batches, so rerunning with the
    same batches changes nothing and loading batches one at a time gives the
    same book as loading them together.
    """
    t = Tables(spark, base)
    loaded = _read(spark, f"{out}/loaded_batches", LOADED_SCHEMA)
    last = loaded.agg(F.max("run")).collect()[0][0]
    run = 0 if last is None else last + 1
    if last is None:
        book = t.loan_transactions.select(*history.BOOK_COLUMNS)
    else:
        book = _read(spark, f"{out}/book", BOOK_SCHEMA).filter(F.col("run") == last) \
            .drop("run")
    incoming = t.incoming_loans.join(loaded.select("batch_id"), "batch_id", "left_anti")
    lab = gate.label(incoming, gate.history_ids_of(t.loan_transactions))
    firsts = incoming.groupBy("batch_id").agg(F.min("ingested_at").alias("_first"))
    new_book = history.merge_accepted(book, gate.accepted(lab), firsts)
    write_table(new_book.withColumn("run", F.lit(run).cast("long")), f"{out}/book", ["run"])
    write_table(firsts.select("batch_id", F.lit(run).cast("long").alias("run")),
                f"{out}/loaded_batches", ["run"])
    return _read(spark, f"{out}/book", BOOK_SCHEMA).filter(F.col("run") == run).drop("run")


def load_accepted_into_history(spark: SparkSession, base: str) -> DataFrame:
    return run_history_load(spark, base, new_work_dir(spark, "load_accepted_into_history"))
